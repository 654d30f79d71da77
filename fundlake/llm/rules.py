"""Quality rules for texts: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text. All measures and all rules become a single
expression of built-in functions, so a scan judges every text in passing: no shuffle,
no Python workers and no state beyond the text at hand.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import table

#: Frequent words of English, German, French and Spanish prose.
STOP_WORDS = """
a an and are as at be by for from has have in is it not of on or that the this to was with you
auf das dem den der des die ein eine für ist mit nicht sich sie und von zu
au aux ce dans de du elle en est et il la le les ne pas pour que qui se sur un une
al como con del el es la las lo los más no para por que se su una y
""".split()


class Rule(NamedTuple):
    """Texts whose ``measure`` lies outside ``least`` to ``most`` are not kept; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=20),
    Rule("repeat_word_share", most=0.3),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_share", most=0.1),
    Rule("stop_word_share", least=0.05),
    Rule("duplicate_line_share", most=0.5),
)

# White space is \t to \r and the space.
_SPACE = r" \\t-\\r"
_WINDOW = 8


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is then computed once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _repeated_words() -> str:
    """SQL for the number of words of array ``w`` in runs of eight that the text holds twice or more."""
    # Hashes of 2, 4 and 8 words, each from two of the hashes before.
    double = "transform({0}, (x, i) -> xxhash64(x, get({0}, i + {1})))".format
    repeated = "filter(s, (x, j) -> x.hash = get(s, j - 1).hash or x.hash = get(s, j + 1).hash)"
    covered = f"""aggregate(
        sort_array(transform({repeated}, x -> x.at)),
        struct(0L as words, 0 as covered),
        (a, at) -> struct(a.words + at + {_WINDOW} - greatest(at, a.covered) as words, at + {_WINDOW} as covered),
        a -> a.words)"""
    by_hash = "sort_array(transform(h, (x, i) -> struct(x as hash, i as at)))"
    count = f"if(size(array_distinct(h)) = size(h), 0L, {_let('s', by_hash, covered)})"
    windows = f"slice({double('h4', 4)}, 1, size(w) - {_WINDOW - 1})"
    return f"if(size(w) <= {_WINDOW}, 0L, {_let('h2', double('w', 1), _let('h4', double('h2', 2), _let('h', windows, count)))})"


def _measures() -> str:
    """SQL for a struct of the measures of column ``text``."""
    stop_words = ", ".join(f"'{word}'" for word in dict.fromkeys(STOP_WORDS))
    measures = f"""named_struct(
        'n_words', cast(size(w) as long),
        'word_chars', cast(char_length(array_join(w, '')) as long),
        'n_symbols', cast(char_length(regexp_replace(text, '[^#*$%&|<>]+', '')) as long),
        'n_stop_words', cast(size(filter(w, x -> lower(x) in ({stop_words}))) as long),
        'n_lines', cast(size(l) as long),
        'n_dup_lines', cast(size(l) - size(array_distinct(l)) as long),
        'n_repeat_words', {_repeated_words()})"""
    lines = f"filter(split(text, '\\\\n'), x -> x rlike '[^{_SPACE}]')"
    return _let("w", f"array_remove(split(text, '[{_SPACE}]+'), '')", _let("l", lines, measures))


_SHARES = {
    "mean_word_chars": "m.word_chars / nullif(m.n_words, 0)",
    "symbol_share": "m.n_symbols / nullif(m.n_words, 0)",
    "stop_word_share": "m.n_stop_words / nullif(m.n_words, 0)",
    "repeat_word_share": "m.n_repeat_words / nullif(m.n_words, 0)",
    "duplicate_line_share": "m.n_dup_lines / nullif(m.n_lines, 0)",
}


def compile_rules(rules: Iterable[Rule] = RULES) -> Column:
    """One expression over column ``text``: its measures, and the measures that break a rule.

    The result is a struct of ``measures`` and ``broken``, the latter in the table's order.
    A share without a denominator breaks no rule.
    """
    checks = []
    for rule in rules:
        value = _SHARES.get(rule.measure, f"m.{rule.measure}")
        sides = [f"{value} {sign} {limit}" for sign, limit in (("<", rule.least), (">", rule.most)) if limit is not None]
        if sides:
            checks.append(f"if({' or '.join(sides)}, '{rule.measure}', null)")
    broken = f"array_compact(array({', '.join(checks)}))" if checks else "cast(array() as array<string>)"
    return F.expr(_let("m", _measures(), f"named_struct('measures', m, 'broken', {broken})"))


def judge_texts(documents: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """Measure every text and check it against ``rules``: one row per row of ``documents``.

    Returns ``doc_id``, the measures, ``broken`` (names of the broken rules) and ``kept``.
    A null text counts as empty. Repeated ids and other columns don't matter.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    judged = texts.select("doc_id", compile_rules(rules).alias("judged"))
    return judged.select("doc_id", "judged.measures.*", "judged.broken", F.expr("size(judged.broken) = 0").alias("kept"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is long, varied and clean enough to keep."""
    failed = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
    return judge_texts(table(spark, root, "documents")).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"{failed} as base_failed", f"kept and not ({failed}) as kept", "n_stop_words", "n_lines", "broken",
    )
