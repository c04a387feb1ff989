"""Personal data in texts: generators propose spans, boosted trees choose among the doubtful ones.

Some spans are certain by their format alone (e-mail and IP addresses, card
numbers with a valid check digit, international phone numbers). Wider
generators propose further candidates, which may overlap each other: long
tokens, long numbers, spelled-out addresses. Gradient-boosted trees score
these by format and context. Their teacher is evidence that only some
candidates carry: a credential's name in front of an assignment, or a certain
span at the same place. The threshold is set on held-out candidates for a target
precision. All of it runs on DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Formats that are personal data by themselves, in the order of the kinds.
CERTAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: High-recall generators; what they find is only a candidate.
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{12,}+",
    "number": r"(?<![0-9A-Za-z.+-])[0-9](?:[\x20.-]?[0-9]){6,}+(?![A-Za-z@])",
    "spelled": r"(?i)\b[a-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]++)++",
}
KINDS = (*CERTAIN, *PROPOSED)
#: An address part of at most 255.
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Code points of text on either side that features may read.
CONTEXT = 24
#: The name of a credential and an assignment, right before its value.
NAMED = r"(?i)(?:token|secret|passw(?:or)?d|pwd|api.?key|credential|bearer)[\"']?\s*[:=]\s*[\"']?$"
PRECISION = 0.98
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _places(gaps: Column, found: Column, kind: str) -> Column:
    """Spans of the matches, from the texts between them; sums run in blocks to stay near linear."""
    count = F.size(found)
    index = F.sequence(F.lit(0), count - 1)
    lengths = F.transform(index, lambda i: (F.length(F.get(gaps, i)) + F.length(F.get(found, i))).cast("long"))

    def spans(sizes: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((count - 1) / _BLOCK).cast("int"))
        before = F.aggregate(
            blocks,
            F.array(F.lit(0).cast("long")),
            lambda sums, b: F.array_append(sums, F.element_at(sums, -1) + _total(F.slice(sizes, b * _BLOCK + 1, F.lit(_BLOCK)))),
        )

        def span(sums: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            start = F.get(sums, block) + _total(F.slice(sizes, block * _BLOCK + 1, i % _BLOCK)) + F.length(F.get(gaps, i))
            value = F.get(found, i)
            return F.struct(
                F.lit(kind).alias("kind"),
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                value.alias("value"),
                F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"),
            )

        return _let(before, lambda sums: F.transform(index, lambda i: span(sums, i)))

    return _let(lengths, spans)


_SPAN = "struct<kind: string, start: bigint, end: bigint, value: string, before: string, after: string>"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their places in code points and their context."""
    none = F.array().cast(f"array<{_SPAN}>")

    def located(found: Column) -> Column:
        places = _let(F.split(text, pattern, -1), lambda gaps: _places(gaps, found, kind))
        return F.when(F.size(found) > 0, places.cast(f"array<{_SPAN}>")).otherwise(none)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _valid(span: Column) -> Column:
    """Whether a match of a certain format passes its check."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
        .when(span["kind"] == "card", F.when(count.between(13, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(span["kind"] == "phone", count.between(9, 15))
        .otherwise(True)
    )


def _overlaps(one: Column, two: Column) -> Column:
    return (one["start"] < two["end"]) & (two["start"] < one["end"])


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a candidate, each in a few steps so that candidates share their values."""
    value, around = span["value"], F.concat(span["before"], F.lit(" "), span["after"])
    size = F.length(value)

    def share(others: str) -> Column:
        return F.round(4 * F.length(F.regexp_replace(value, others, "")) / size).cast("int")

    return {
        "kind_no": F.array_position(F.array(*[F.lit(k) for k in KINDS]), span["kind"]).cast("int"),
        "size": F.least(F.floor(size / 4), F.lit(16)).cast("int"),
        "digits": share("[^0-9]"),
        "upper": share("[^A-Z]"),
        "marks": share("[A-Za-z0-9]"),
        "check_digit": F.coalesce(F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")), F.lit(False)).cast("int"),
        "hexadecimal": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("int"),
        "quoted": (span["before"].rlike("[\"']$") & span["after"].rlike("^[\"']")).cast("int"),
        "assigned": span["before"].rlike("[:=]\\s*[\"']?$").cast("int"),
        "digits_near": around.rlike("[0-9]{3}").cast("int"),
    }


def _key(span: Column) -> Column:
    return F.concat_ws(",", *(F.coalesce(v.cast("string"), F.lit("0")) for v in _features(span).values()))


def _chosen(candidates: DataFrame, precision: float) -> list[str]:
    """The feature keys whose candidates are to be redacted.

    ``candidates`` has a key and whether there is evidence for it (0 or 1).
    All candidates count; they are summed by key first, and the number of keys
    is bounded by the features' steps.
    """
    names = list(_features(F.lit(None).cast(_SPAN)))
    parts = F.split("key", ",")
    rows = candidates.groupBy("key", "evidence").agg(F.count("*").cast("double").alias("n"))
    rows = rows.select("key", "evidence", "n", *(F.get(parts, F.lit(i)).cast("double").alias(n) for i, n in enumerate(names)))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).checkpoint()
    if rows.select("evidence").distinct().count() < 2:
        return [r.key for r in rows.where("evidence = 1").select("key").collect()]
    trees = GBTClassifier(labelCol="evidence", weightCol="n", maxIter=10, maxDepth=4, minInstancesPerNode=1, stepSize=0.3, seed=11)
    fold = F.pmod(F.xxhash64("key"), F.lit(3)) == 0
    fitted = rows.where(~fold)
    model = trees.fit(fitted if fitted.select("evidence").distinct().count() == 2 else rows)
    scored = model.transform(rows).select("key", "evidence", "n", F.get(vector_to_array("probability"), F.lit(1)).alias("p")).collect()
    true = found = 0.0
    threshold = 2.0
    for p in sorted({r.p for r in scored}, reverse=True):
        true += sum(r.n * r.evidence for r in scored if r.p == p)
        found += sum(r.n for r in scored if r.p == p)
        if true >= precision * found:
            threshold = p
    return sorted({r.key for r in scored if r.p >= threshold})


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = PRECISION) -> DataFrame:
    """The spans of personal data of each text: the id and ``spans``.

    ``spans`` lists kind, start and end (code points, end exclusive) by kind in
    the order of ``KINDS``, then by start. Certain spans always stay; a candidate
    that has evidence of its own or is selected by the trees is added where it
    overlaps none of them. One row for each input
    row; null and empty texts have no spans, and ids may be null or repeat.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    certain = F.filter(F.concat(*(matches(body, kind, pattern) for kind, pattern in CERTAIN.items())), _valid)
    proposed = F.concat(*(matches(body, kind, pattern) for kind, pattern in PROPOSED.items()))
    found = docs.select(F.col(doc_id).alias("doc"), certain.alias("certain"), proposed.alias("proposed"))

    def judged(span: Column) -> Column:
        overlap = F.exists("certain", lambda other: _overlaps(span, other))
        return F.struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            _key(span).alias("key"),
            overlap.alias("overlap"),
            (overlap | span["before"].rlike(NAMED)).cast("int").alias("evidence"),
        )

    def place(span: Column) -> Column:
        return F.struct(span["kind"], span["start"], span["end"])

    found = found.select("doc", F.transform("certain", place).alias("certain"), F.transform("proposed", judged).alias("proposed")).checkpoint()
    keys = _chosen(found.select(F.explode("proposed").alias("c")).select("c.key", "c.evidence"), precision)
    chosen = F.array(*[F.lit(k) for k in keys]).cast("array<string>")
    added = F.filter("proposed", lambda span: ~span["overlap"] & ((span["evidence"] == 1) | F.array_contains(chosen, span["key"])))
    return found.select(F.col("doc").alias(doc_id), F.concat("certain", F.transform(added, place)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans merge into the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int"))
        fresh = F.struct(span["end"].alias("at"), F.concat(done["out"], gap, F.lit("["), span["kind"], F.lit("]")).alias("out"))
        inside = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))
        return F.when(span["start"] >= done["at"], fresh).otherwise(inside)

    return F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
