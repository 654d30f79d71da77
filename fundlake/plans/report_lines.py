"""Daily fund report lines: validation, typing, candidate selection and the
keyed dedup that produces the bronze report table.

A *line* is one data line of a report CSV, identified by
``(source_file, member, line_no)``; a landed copy of the same line may
repeat. Column names are the lower-case report headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.calendar import month_start
from fundlake.functions.decimal_math import safe_return
from fundlake.functions.parsing import parse_date, parse_decimal, parse_int
from fundlake.functions.text import NULL_TOKENS, is_blank, strip_key
from fundlake.operators.relational import dedup_by_key
from fundlake.schemas import BRONZE_REPORT_COLUMNS, REPORT_KEYS, REPORT_MEASURES
from fundlake.sources.archives import archive_contents, archive_order

LINE_ID = ["source_file", "member", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop landed copies of the same line (same file, member and number)."""
    return _together(lines, LINE_ID).dropDuplicates(LINE_ID)


def _together(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring rows of the same key together before they are aggregated.

    Few lines repeat, so aggregating them where they are read saves nothing, but
    sorts all that a task reads, however large the landed file.
    """
    return rows.repartition(*keys)


def fund_type(c) -> Column:
    """Fund type text; blank or a missing-value token is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~is_blank(col) & ~col.isin(*NULL_TOKENS), col)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Stripped key, strict date and a status per line.

    ``bad_key`` when nothing remains of the key, else ``bad_date`` when the
    date is not a valid ``yyyy-MM-dd``, else ``ok``.
    """
    key = strip_key("cnpj_fundo")
    date = parse_date("dt_comptc")
    return lines.withColumns(
        {
            "cnpj_fundo": key,
            "dt_comptc": date,
            "status": F.when(key.isNull(), "bad_key").when(date.isNull(), "bad_date").otherwise("ok"),
        }
    )


def reported_years(lines: DataFrame) -> DataFrame:
    """The years that valid lines report on, one ``year`` a row; lines need not be deduplicated for it."""
    return classify_lines(lines).filter(F.col("status") == "ok").select(F.year("dt_comptc").alias("year")).distinct()


def validate_reports(lines: DataFrame) -> DataFrame:
    """Distinct lines with their status: ``ok`` rows are accepted, the others
    form the quarantine."""
    return classify_lines(distinct_lines(lines)).select(*LINE_ID, "cnpj_fundo", "dt_comptc", "status")


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed measures: decimal comma accepted, junk and overflow NULL."""
    cols = {m: parse_decimal(m, *_dec(t)) for m, t in REPORT_MEASURES.items()}
    cols["nr_cotst"] = parse_int("nr_cotst")
    cols["tp_fundo"] = fund_type("tp_fundo")
    return lines.withColumns(cols)


def parse_measures(lines: DataFrame) -> DataFrame:
    """Every distinct line with its key, date and typed measures."""
    return type_lines(classify_lines(distinct_lines(lines))).select(
        *LINE_ID, "cnpj_fundo", "dt_comptc", *REPORT_MEASURES, "nr_cotst"
    )


def _dec(t: str) -> tuple[int, int]:
    p, s = t[len("decimal("):-1].split(",")
    return int(p), int(s)


def measure_values(lines: DataFrame) -> DataFrame:
    """Each published measure of every accepted line, with what became of it.

    ``outcome`` is ``kept``, or why loading gives NULL: ``missing``, ``too_large``
    for its column, or ``unreadable``. ``n`` is the number of values, here 1.
    """
    ok = classify_lines(distinct_lines(lines)).filter(F.col("status") == "ok")
    typed = {m: parse_decimal(m, *_dec(t)) for m, t in REPORT_MEASURES.items()} | {"nr_cotst": parse_int("nr_cotst")}
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value"), c.isNotNull().alias("kept")) for m, c in typed.items()]))
    values = ok.select(*LINE_ID, pairs.alias("v")).select(*LINE_ID, "v.*")
    text = strip_key("value")
    # A decimal comma is read in every column but the holder count.
    number = F.when(F.col("column_name") == "nr_cotst", text).otherwise(F.translate(text, ",", "."))
    outcome = (
        F.when(F.col("kept"), "kept")
        .when(text.isNull() | F.lower(text).isin("nan", "none", "na"), "missing")
        .when(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), "too_large")
        .otherwise("unreadable")
    )
    return values.select(*LINE_ID, "column_name", "value", outcome.alias("outcome"), F.lit(1).cast("bigint").alias("n"))


def condensed_values(values: DataFrame) -> DataFrame:
    """The values of :func:`measure_values` in few rows: alike ones are one row with their number.

    Unreadable and too large values keep their line; of the others, only the file, the
    column and the outcome are kept.
    """
    listed = F.col("outcome").isin("unreadable", "too_large")
    return values.groupBy("source_file", "column_name", "outcome", *[F.when(listed, F.col(c)).alias(c) for c in ("member", "line_no", "value")]).agg(F.sum("n").alias("n"))


def lost_value_counts(values: DataFrame) -> DataFrame:
    """Per file and measure, the values that were lost, by reason; condensed or not."""
    lost = [F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("n"))), F.lit(0)).alias(f"n_{o}") for o in ("missing", "unreadable", "too_large")]
    return values.groupBy("source_file", "column_name").agg(F.sum("n").alias("n_lines"), *lost)


def candidate_lines(lines: DataFrame, listing: DataFrame, archives: DataFrame | None = None) -> DataFrame:
    """Lines of each archive's first CSV member, with the archive's period.

    Only the first ``.csv`` member of an archive is read (a restatement
    member is ignored). ``archives`` optionally restricts to a set of
    archive paths (``archive_path`` column). The listing has one row per
    landed file, bounded by the calendar, so it is broadcast.
    """
    members = archive_contents(listing).filter(F.col("status") == "loaded")
    if archives is not None:
        members = members.join(archives.select("archive_path"), "archive_path", "left_semi")
    members = members.select(
        F.col("archive_path").alias("source_file"),
        F.col("first_member").alias("member"),
        archive_order(F.col("archive_path")).alias("archive_period"),
    )
    return lines.join(F.broadcast(members), ["source_file", "member"], "inner")


def bronze_reports(
    candidates: DataFrame,
    run_ts: Column,
    order: tuple[str, ...] = ("archive_period", "line_no", "source_url"),
) -> DataFrame:
    """One bronze row per fund-day: the first valid line by archive period,
    then line number. ``ingested_at`` = ``run_ts``, ``source_url`` = archive.
    """
    typed = type_lines(classify_lines(candidates)).filter(F.col("status") == "ok")
    extra = [c for c in order if c not in ("archive_period", "line_no", "source_url")]
    rows = typed.select(
        *REPORT_KEYS,
        "archive_period",
        "line_no",
        *extra,
        "tp_fundo",
        *REPORT_MEASURES,
        "nr_cotst",
        F.col("source_file").alias("source_url"),
    )
    first = dedup_by_key(_together(rows, REPORT_KEYS), REPORT_KEYS, list(order))
    return first.withColumn("ingested_at", run_ts).select(*BRONZE_REPORT_COLUMNS)


def published_days(lines: DataFrame, listing: DataFrame, archives: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bronze's fund-days with their ``kept`` values and the ``latest`` published ones.

    Bronze keeps a fund-day's first line. Later lines of the same subclass, in
    later archives or in an archive's restatement members, may correct it: each
    of ``columns`` has its last non-NULL value there, NULL if there is none. Both
    come from one aggregation per fund-day and subclass.
    """
    loaded = archive_contents(listing).filter(F.col("status") == "loaded").join(archives.select("archive_path"), "archive_path", "left_semi")
    members = listing.select(F.col("path").alias("archive_path"), F.posexplode("members").alias("position", "member")).filter(F.lower("member").endswith(".csv"))
    # One row per archive member, bounded by the calendar.
    members = members.join(loaded, "archive_path").select(
        F.col("archive_path").alias("source_file"),
        "member",
        "position",
        (F.col("member") == F.col("first_member")).alias("is_first"),
        archive_order(F.col("archive_path")).alias("archive_period"),
    )
    typed = type_lines(classify_lines(lines.join(F.broadcast(members), ["source_file", "member"]))).filter(F.col("status") == "ok")
    kept = F.when(F.col("is_first"), F.struct("archive_period", "line_no", "source_file", *columns))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("archive_period", "position", "line_no", F.col(c).alias("value")))).alias(c) for c in columns]
    rows = typed.select(*REPORT_KEYS, F.coalesce("id_subclasse", F.lit("")).alias("subclass"), "archive_period", "position", "is_first", "line_no", "source_file", *columns)
    # Shuffled as lines, once: what is found of a line for each column is several times as wide.
    by_subclass = _together(rows, REPORT_KEYS).groupBy(*REPORT_KEYS, "subclass").agg(F.min(kept).alias("kept"), *latest)
    first = by_subclass.filter(F.col("kept").isNotNull()).groupBy(*REPORT_KEYS).agg(F.min(F.struct("kept", "subclass", *columns)).alias("first"))
    return first.select(
        *REPORT_KEYS,
        F.struct(*[F.col(f"first.kept.{c}") for c in columns]).alias("kept"),
        F.struct(*[F.col(f"first.{c}.value").alias(c) for c in columns]).alias("latest"),
    )


def restated_fund_months(lines: DataFrame, listing: DataFrame, archives: DataFrame) -> DataFrame:
    """Fund-months whose return changes if later corrections of prices count."""
    days = published_days(lines, listing, archives, ["vl_quota"]).select(*REPORT_KEYS, F.col("kept.vl_quota").alias("kept"), F.col("latest.vl_quota").alias("corrected"))
    months = days.groupBy("cnpj_fundo", month_start("dt_comptc").alias("ano_mes")).agg(
        *[F.min_by(c, "dt_comptc").alias(f"{c}_first") for c in ("kept", "corrected")],
        *[F.max_by(c, "dt_comptc").alias(f"{c}_last") for c in ("kept", "corrected")],
        F.count_if(~F.col("kept").eqNullSafe(F.col("corrected"))).alias("n_corrected_days"),
    )
    return months.select(
        "cnpj_fundo",
        "ano_mes",
        safe_return("kept_last", "kept_first", 6, 8).cast("decimal(20,6)").alias("rentabilidade_mes_pct"),
        safe_return("corrected_last", "corrected_first", 6, 8).cast("decimal(20,6)").alias("rentabilidade_corrigida_pct"),
        "n_corrected_days",
    ).filter(~F.col("rentabilidade_mes_pct").eqNullSafe(F.col("rentabilidade_corrigida_pct")))


def dedup_reports(candidates: DataFrame) -> DataFrame:
    """The line that represents each fund-day and how many lines carry it."""
    ok = classify_lines(candidates).filter(F.col("status") == "ok")
    order = F.struct("archive_period", "line_no", "source_file")
    return ok.groupBy(*REPORT_KEYS).agg(
        F.min(order).alias("first"),
        F.count_distinct("source_file", "member", "line_no").alias("n_lines"),
    ).select(*REPORT_KEYS, "first.source_file", "first.line_no", "n_lines")


def duplicate_report_audit(candidates: DataFrame) -> DataFrame:
    """Fund-days on two or more lines: versions, winning and last file."""
    ok = type_lines(classify_lines(candidates)).filter(F.col("status") == "ok")
    order = F.struct("archive_period", "line_no", "source_file")
    version = F.struct("tp_fundo", *REPORT_MEASURES, "nr_cotst")
    line = F.when(F.col("line_no").isNotNull(), F.struct(*LINE_ID))
    rows = ok.select(*REPORT_KEYS, *LINE_ID, "archive_period", "tp_fundo", *REPORT_MEASURES, "nr_cotst")
    # A fund-day has few lines. Two distinct counts would shuffle each line three times.
    agg = _together(rows, REPORT_KEYS).groupBy(*REPORT_KEYS).agg(
        F.size(F.collect_set(line)).cast("bigint").alias("n_lines"),
        F.size(F.collect_set(version)).cast("bigint").alias("n_versions"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    return agg.filter(F.col("n_lines") >= 2).select(
        *REPORT_KEYS,
        "n_lines",
        "n_versions",
        F.col("first.source_file").alias("winner_file"),
        F.col("last.source_file").alias("last_file"),
    )


def reject_counts(lines: DataFrame) -> DataFrame:
    """Per landed file and member: lines, rejects by reason and kept lines."""
    v = classify_lines(distinct_lines(lines))
    return v.groupBy("source_file", "member").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "bad_key").alias("bad_key"),
        F.count_if(F.col("status") == "bad_date").alias("bad_date"),
        F.count_if(F.col("status") == "ok").alias("kept"),
    )


def typed_batch(candidates: DataFrame) -> DataFrame:
    """All lines typed for the bronze table, neither validated nor deduplicated."""
    return type_lines(classify_lines(candidates)).select(
        *REPORT_KEYS, "tp_fundo", *REPORT_MEASURES, "nr_cotst", F.col("source_file").alias("source_url")
    )
