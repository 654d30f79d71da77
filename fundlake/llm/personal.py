"""Personal data in text: fixed formats, and further spans that resemble them.

Fixed formats (mail and network addresses, card and phone numbers) are always reported.
Beyond them, a wide pattern proposes overlapping candidates; gradient-boosted trees judge
them by format and context. The trees learn from candidates that hold a valid fixed format
against those that don't, without seeing the checks themselves, and a threshold chosen on
held-back candidates decides which others count too, such as numbers with a typing error.

Patterns begin only where a run of their characters begins or the last match ended, and
don't give back characters, so that long runs take linear time.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import staged, table

DIGITS = "regexp_replace(value, '[^0-9]', '')"
LUHN = f"aggregate(sequence(1, length({DIGITS})), 0, (s, i) -> s + if(i % 2 = 1, int(substring({DIGITS}, -i, 1)), int(substring({DIGITS}, -i, 1)) * 2 - if(int(substring({DIGITS}, -i, 1)) > 4, 9, 0))) % 10 = 0"
#: Kind: pattern, a text that any match holds, and the check of a match.
FORMATS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".", "forall(split(value, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(right(p, 3)) <= 255)"),
    "card": (r"[0-9](?:[ -]?[0-9])++", "", f"if(length({DIGITS}) between 12 and 19, {LUHN}, false)"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", f"length({DIGITS}) between 9 and 15"),
}
#: Runs that may be personal: long numbers with separators, words with an @, quoted keys.
CANDIDATE = r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){7,30}+|(?<!\S)[^\s@]{1,64}@[^\s@]{3,255}+|(?<=[\"'])[A-Za-z0-9+/_=-]{20,200}+(?=[\"'])"
CONTEXT = 24
#: The precision that the threshold must reach on the held-back fifth of the candidates.
PRECISION = 0.9
FEATURES = {
    "length": "length(value)",
    "digits": f"length({DIGITS})",
    "letters": "length(regexp_replace(value, '[^A-Za-z]', ''))",
    "separators": "length(regexp_replace(value, '[A-Za-z0-9]', ''))",
    "dots": "length(value) - length(replace(value, '.', ''))",
    "at": "int(contains(value, '@'))",
    "plus": "int(startswith(value, '+'))",
    "brackets": "int(contains(value, '('))",
    "named": "int(before rlike '(?i)(mail|phone|tel|call|card|address|contact)[^A-Za-z]*$')",
    "assigned": "int(before rlike '[=:][^A-Za-z0-9]*$')",
    "begins": "int(trim(before) = '')",
}
SPAN = "array<struct<start:int,end:int,value:string>>"


def _spans(pattern: str, holds: str = "") -> Column:
    """All matches in ``text`` with their places in code points, end exclusive."""
    found, gaps = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    pieces = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["m"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(start.alias("start"), end.alias("end"), piece["m"].alias("value")))).alias("out"))

    none = F.expr(f"cast(array() as {SPAN})")
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("out")), place, lambda state: state["out"])
    return F.when(F.contains("text", F.lit(holds)), spans).otherwise(none)


def _joined(spans: str) -> str:
    """``kind:start:end`` by start, then by the kinds' order."""
    return f"array_join(transform(array_sort(transform({spans}, s -> struct(s.start, s.place, s.end, s.kind))), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def fixed_formats(documents: DataFrame) -> DataFrame:
    """Rows of ``row``, ``doc_id``, ``base`` (valid fixed formats) and ``candidates``."""
    text = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, (pattern, holds, _) in FORMATS.items():
        text = text.withColumn(kind, _spans(pattern, holds))
    text = text.withColumn("candidates", _spans(CANDIDATE)).withColumn(
        "candidates", F.expr(f"transform(candidates, c -> struct(c.start, c.end, c.value, substring(text, greatest(1, c.start + 1 - {CONTEXT}), least({CONTEXT}, c.start)) as before))")
    )
    valid = []
    for place, (kind, (_, _, check)) in enumerate(FORMATS.items()):
        value = check.replace("value", "v.value")
        valid.append(f"transform(filter({kind}, v -> {value}), v -> struct(v.start, v.end, '{kind}' as kind, {place} as place))")
    return text.select("row", "doc_id", F.expr(f"concat({', '.join(valid)})").alias("base"), "candidates")


def judged_candidates(found: DataFrame) -> DataFrame:
    """Candidates beyond the fixed formats that the trees take for personal data.

    All candidates count: those with equal features are one row for the trees, weighted by
    their number. Without candidates of both sorts to learn from, none are taken.
    """
    each = found.select("row", "base", F.explode("candidates").alias("c")).select(
        "row", "c.start", "c.end", "c.value", "c.before", F.expr("exists(base, b -> b.start < c.end and c.start < b.end)").cast("double").alias("label")
    )
    each = staged(each.select("row", "start", "end", "label", F.expr("contains(value, '@')").alias("mail"), *(F.expr(f"double({rule})").alias(name) for name, rule in FEATURES.items())), "candidates")
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    held = (F.pmod(F.xxhash64("row", "start"), F.lit(5)) == 0).alias("held")
    alike = staged(each.groupBy(*FEATURES, "label", held).agg(F.count("*").cast("double").alias("weight")), "alike")
    alike = assemble.transform(alike).select("features", "label", "held", "weight")
    fitted, held_back = alike.filter("not held"), alike.filter("held")
    none = each.filter("false").select("row", F.lit("").alias("kind"), "start", "end")
    if fitted.select("label").distinct().count() < 2:
        return none
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=5, maxMemoryInMB=64, weightCol="weight").fit(fitted)
    score = vector_to_array("probability")[1]
    bins = model.transform(held_back).groupBy(F.floor(score * 50).alias("bin")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("bin")).collect()
    threshold, right, n = 1.01, 0.0, 0
    for b in bins:
        right, n = right + b.right, n + b.n
        if right >= PRECISION * n:
            threshold = b.bin / 50
    scored = model.transform(assemble.transform(each.filter("label = 0")))
    kind = F.when(F.col("mail"), "email").when((F.col("letters") > 0), "key").when(F.col("plus") > 0, "phone").otherwise("number")
    return scored.filter(score >= threshold).select("row", kind.alias("kind"), "start", "end")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document the fixed formats' counts and digest, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, joined by commas. Null and
    empty texts have none. Repeated ids are kept as separate rows.
    """
    found = staged(fixed_formats(documents), "formats")
    place = len(FORMATS)
    added = judged_candidates(found).groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind", F.lit(place).alias("place"))).alias("added"))
    counts = [F.expr(f"cast(size(filter(base, b -> b.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in FORMATS]
    return found.select("row", "doc_id", "base").join(staged(added, "added"), "row", "left").select(
        "doc_id",
        *counts,
        F.sha2(F.expr(_joined("base")), 256).alias("base_sha256"),
        F.expr(_joined("concat(base, coalesce(added, filter(base, b -> false)))")).alias("spans"),
    )


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(table(spark, root, "documents"))
