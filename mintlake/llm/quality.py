"""Quality filtering: remove lines that violate a rule, then flag documents that lose too much."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintlake.llm.corpus import null_to_empty, make_text_udf, with_struct_fields

# Patterns for legal, consent and site notices in English, German, French and Spanish.
NOTICE_PATTERNS = (
    "all rights reserved",
    "accept (?:all )?cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "(?:licensed|released) under",
    "lorem ipsum",
    "privacy policy",
    "share (?:this|on) (?:article|page|post|facebook|twitter)",
    "sign up for our",
    "skip to (?:main )?content",
    "subscribe to our",
    "terms of (?:use|service)",
    "uses? cookies",
    "alle rechte vorbehalten",
    "cookies akzeptieren",
    "datenschutzerklärung",
    "hier klicken",
    "lizenziert unter",
    "newsletter abonnieren",
    "nutzungsbedingungen",
    "verwende[nt] cookies",
    "accepter les cookies",
    "cliquez ici",
    "conditions d['’]utilisation",
    "mentions légales",
    "politique de confidentialité",
    "sous licence",
    "tous droits réservés",
    "utilis(?:e|ons) des cookies",
    "aceptar (?:las )?cookies",
    "aviso legal",
    "bajo (?:la )?licencia",
    "ha(?:z|ga) clic aquí",
    "política de (?:privacidad|cookies)",
    "términos de uso",
    "todos los derechos reservados",
    "utiliza(?:mos)? cookies",
)
# Stems of words that are common in such notices, in the same four languages.
NOTICE_STEMS = """
    accept advert agree analytic brows click consent content continu cookie copyright enable
    experience facebook ipsum javascript licen lorem newsletter partner personali polic preference
    privac released reserv rights setting share sign site skip subscri terms twitter visit website
    abonn akzept datenschutz einstellung klick lizen nutzung rechte vorbehalten webseite zustimm
    cliqu conditions confidentialit droits légal mentions navig paramètre politique réserv utilis
    acept aviso clic derechos legal naveg política sitio suscr términos utiliz
""".split()
# Maximum average characters per menu item, or per run of symbols, for a line to be flagged.
_ITEM_LENGTH = 25
_REPEAT_WINDOW = 5
_METRICS_TYPE = pa.struct(
    (name, pa.int64())
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
)


def is_navigation(line: Column) -> Column:
    """Check for short items separated by pipes, bullets or arrows, as in menus or breadcrumbs."""
    n_separators = F.regexp_count(line, F.lit(r"[|•](?<![|•]{2})|[>·→](?<= .) (?!\d)"))
    is_dense = (n_separators + 1) * _ITEM_LENGTH >= F.length(line)
    return line.rlike("[|•>·→]") & (n_separators > 0) & is_dense


def is_overpunctuated(line: Column) -> Column:
    """Check whether runs of symbols or exclamation marks occur every few words."""
    n_symbol_runs = F.regexp_count(line, F.lit("[!#$%&*<=>?^~][!#$%&*<=>?^~]+"))
    return n_symbol_runs * _ITEM_LENGTH >= F.length(line)


def is_unpunctuated(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation."""
    return ~line.rlike(r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|:\s*+$""")


def is_boilerplate(line: Column, min_percent: int = 8) -> Column:
    """Check whether a line of any length is a legal, consent or site notice.

    The line must match :data:`NOTICE_PATTERNS` or contain a copyright sign. Notice keywords must
    also make up at least ``min_percent`` of its words, to exclude text that only mentions a notice.
    """
    has_notice = F.lower(line).rlike(rf"©|\b(?:{'|'.join(NOTICE_PATTERNS)})(?!\p{{L}})")
    n_keywords = F.regexp_count(
        F.lower(line), F.lit(rf"©|\b(?:{'|'.join(NOTICE_STEMS)})")
    )
    return has_notice & (
        100 * n_keywords >= min_percent * F.regexp_count(line, F.lit(r"\S+"))
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "overpunctuated": is_overpunctuated,
    "unpunctuated": is_unpunctuated,
}


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_lost_percent: int = 50,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Remove low-quality lines from each ``text`` and flag whether to keep the document.

    Adds the following columns, overwriting any with the same names:

    - metrics of the original text, with words split on ASCII whitespace: ``n_words``,
      ``word_chars``, ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
      duplicate an earlier one) and ``n_repeat_words`` (words covered by a repeated 5-gram);
    - ``base_failed``: too few words, or too many repeated words;
    - ``clean_text``: the lines that pass all rules, unchanged; blank lines always pass;
    - ``removed_lines``: each removed ``line`` and the first ``rule`` it violated, and
      ``lost_chars``, the number of non-whitespace characters removed;
    - ``kept``: not ``base_failed``, and at most ``max_lost_percent`` of ``word_chars`` is removed.

    Null text is treated as empty and is not kept. A document exactly at a threshold passes. Each
    row is evaluated independently and in full, without a shuffle, so duplicate rows get the same
    result and empty input returns no rows.
    """
    text = null_to_empty("text")
    with_metrics = with_struct_fields(
        docs, make_text_udf(_compute_metrics, _METRICS_TYPE)(text.cast("binary"))
    )
    rule_results = F.transform(
        F.split(text, "\n"), lambda line: _apply_line_rules(line, rules)
    )
    # The one-element array binds the results to a variable, so the rules run once for all three uses.
    cleaned = with_struct_fields(
        with_metrics, F.transform(F.array(rule_results), _split_by_rule_result)[0]
    )

    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | too_repetitive
    within_loss_limit = 100 * F.col("lost_chars") <= max_lost_percent * F.col(
        "word_chars"
    )
    return cleaned.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )


def _apply_line_rules(
    line: Column, rules: Mapping[str, Callable[[Column], Column]]
) -> Column:
    violated_rule = F.when(~line.rlike(r"\S"), F.lit(None).cast("string"))
    for name, predicate in rules.items():
        violated_rule = violated_rule.when(predicate(line), name)
    return F.struct(line.alias("line"), violated_rule.alias("rule"))


def _split_by_rule_result(judged: Column) -> Column:
    passed = F.filter(judged, lambda entry: entry.rule.isNull())
    removed = F.filter(judged, lambda entry: entry.rule.isNotNull())
    lost_chars = F.length(F.regexp_replace(F.array_join(removed.line, ""), r"\s", ""))
    return F.struct(
        F.array_join(passed.line, "\n").alias("clean_text"),
        removed.alias("removed_lines"),
        lost_chars.cast("bigint").alias("lost_chars"),
    )


def _compute_metrics(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_repeated = previous_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_repeated += start + _REPEAT_WINDOW - max(start, previous_end)
            previous_end = start + _REPEAT_WINDOW
    return n_repeated
