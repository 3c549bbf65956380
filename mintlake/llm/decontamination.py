"""Detect benchmark items in documents, even when their names, numbers and units were changed.

Everything here is built-in Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add
from string import ascii_letters, ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintlake.llm.corpus import DOCUMENT_KEY, document_key, null_to_empty, join_findings
from mintlake.operators.joins import salted_inner_join, lookup_join, bloom_prefilter
from mintlake.scratch import materialize
from mintlake.session import shuffle_partitions

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"
# With fewer literal words, a template would match any list of numbers or names.
_MIN_LITERAL_WORDS = 3

# English number words, and common units of money, length, mass, volume and time.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNITS = """
    $ € £ ¥ % ° percent degree degrees cent cents dollar dollars euro euros pound pounds yen
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    millimetre millimetres centimetre centimetres metre metres kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
""".split()

_CJK_RANGES = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]"
_NUMERAL = r"[0-9]++(?:[.,][0-9]++){0,6}+"
# A word, a number, a unit symbol, or one character of a script written without spaces.
# Java uses a lookup table for listed letters, so the first branch is a fast path for the second.
_TOKEN = rf"[{ascii_letters}]+{_LETTER}*|{_LETTER}+|{_NUMERAL}|[$€£¥%°{_CJK_RANGES}]"
_NUMBER = rf"(?:{_NUMERAL}|(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER}))"
_CAPITALISED = rf"\p{{Lu}}\p{{M}}*\p{{Ll}}{_LETTER}*"
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[n] + word[n].upper() for word in NUMBER_WORDS}))}]"
    for n in range(3)
)
# In a template, a multi-word value is one token: "two hundred and five", or "Mary Ann". The first
# branch is a fast path for the common case, a word whose prefix rules out both a number and a name.
_TEMPLATE_TOKEN = (
    rf"(?!{_NUMBER_WORD_PREFIX})[{ascii_lowercase}]+{_LETTER}*"
    rf"|{_NUMBER}(?:(?:(?<=hundred|thousand) and)?[ -]{_NUMBER}){{0,15}}"
    rf"|{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,15}}|{_TOKEN}"
)


@dataclass(frozen=True)
class MatchConfig:
    """Sliding window size and the thresholds at which a match counts as a leak.

    Windows have ``window`` tokens. A shorter item must match in full, and verbatim if it is below
    ``min_tokens``. A leak needs either ``min_percent`` of its item's windows, which excludes a
    common phrase on its own, or ``enough_windows``, which catches an excerpt of a long item.
    """

    window: int = 10
    min_tokens: int = 6
    min_percent: int = 50
    enough_windows: int = 11


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Flag each document in which :func:`match_templates` finds a leak.

    Adds these columns, replacing any of the same name: ``contaminated``, ``n_items`` (leaked
    items), ``first_item_id`` (their minimum id), ``n_windows`` (matching windows) and
    ``reparameterised`` (at least one leak has different slot values).

    A window shared by several leaks is attributed to all those with the most windows, or to the
    unchanged ones among them if there are any. A complete unchanged item always counts. A verbatim
    copy is thus attributed to its own item, and a copy with new values to every item whose template
    it matches.

    Null text is treated as empty and uncontaminated. Each row is evaluated on its own text, even
    with null or duplicate ids, and duplicate rows get the same result. An empty benchmark flags
    nothing, and empty ``docs`` returns no rows.
    """
    signatures, matches = _match_signatures(docs, benchmark, config, broadcast_bytes)
    position_cols = ("trace", "is_verbatim", "start", "width")
    score = F.struct("n_windows", "is_unchanged")
    attributed_leaks = (
        matches.filter("is_leak")
        .withColumn(
            "is_unchanged", F.forall("slots", lambda slot: slot.was == slot.now)
        )
        .withColumn("start", F.explode("starts"))
        .withColumn(
            "is_best", score == F.max(score).over(Window.partitionBy(*position_cols))
        )
        .filter("is_best OR is_unchanged AND n_windows = item_windows")
    )
    count_sql = "count(DISTINCT start, width) FILTER (WHERE is_verbatim = {})"
    leak_stats = attributed_leaks.groupBy("trace").agg(
        F.lit(True).alias("contaminated"),
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min("item_id").alias("first_item_id"),
        F.greatest(*(F.expr(count_sql.format(flag)) for flag in (True, False))).alias(
            "n_windows"
        ),
        F.bool_or(~F.col("is_unchanged")).alias("reparameterised"),
    )
    findings = lookup_join(
        signatures.select(*DOCUMENT_KEY, "trace"), leak_stats, "trace", "inner"
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "n_windows": 0,
        "reparameterised": False,
    }
    return join_findings(docs, materialize(findings.drop("trace"))).withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def match_templates(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per document span that matches the template of a benchmark item.

    A template is a text's lower-cased tokens, without punctuation, in which each number, unit and
    run of capitalised words is one typed placeholder. Its windows are joined on their hash, unless
    they are mostly placeholders and have fewer than three literal words. Windows of the original
    words are also joined, case-insensitively; those matches are marked ``is_verbatim``.

    Windows with the same offset between document and item form a match, from token ``start`` up to
    ``end``. Its ``slots`` hold each value in the item (``was``) and in the document (``now``).
    ``is_consistent`` is true if equal values remain equal and distinct names remain distinct.
    ``is_leak`` is true if the match is consistent and meets the :class:`MatchConfig` thresholds.

    Items that match a span identically, as with a common phrase, share a row: ``item_ids`` lists
    them all and ``item_id`` is the minimum. The benchmark's windows are broadcast if they fit in
    ``broadcast_bytes``. Otherwise a bounded-size Bloom filter of them is broadcast, and only the
    document windows that pass it are shuffled. Both strategies return the same matches.
    """
    signatures, matches = _match_signatures(docs, benchmark, config, broadcast_bytes)
    detail_cols = ["n_windows", "slots", "is_verbatim", "is_consistent", "is_leak"]
    matched_spans = matches.groupBy("trace", "start", "end", *detail_cols).agg(
        F.min("item_id").alias("item_id"),
        F.sort_array(F.collect_set(F.struct("item_id"))).item_id.alias("item_ids"),
    )
    span_cols = (
        (F.col("origin") + F.col(name)).alias(name) for name in ("start", "end")
    )
    return lookup_join(signatures, materialize(matched_spans), "trace", "inner").select(
        "doc_id", *DOCUMENT_KEY, "item_id", *span_cols, *detail_cols, "item_ids"
    )


def _match_signatures(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`_compute_signatures` output and each distinct signature's item matches.

    Deduplicating by signature joins a common phrase to its items only once, however many documents
    match on that phrase alone.
    """
    item_windows = materialize(_benchmark_windows(benchmark, config))
    row_bytes = (
        F.octet_length(F.array_join("item_words", "")) + 32 * F.col("width") + 96
    )
    widths, n_bytes = item_windows.agg(F.collect_set("width"), F.sum(row_bytes)).first()
    can_broadcast = (n_bytes or 0) <= broadcast_bytes

    signatures = materialize(
        _compute_signatures(
            docs, item_windows, sorted(widths) or [config.window], can_broadcast
        )
    )
    windows = (
        signatures.select("trace", "windows")
        .dropDuplicates(["trace"])
        # A few signatures can fan out to many items, so repartition regardless of input size.
        .repartition(shuffle_partitions(docs.sparkSession), "trace")
        .select("trace", F.inline("windows"))
    )
    if can_broadcast:
        hits = windows.join(F.broadcast(item_windows), "key")
    else:
        hits = salted_inner_join(windows, item_windows, "key")
    offset = (F.col("start") - F.col("item_start")).alias("shift")
    aligned_tokens = F.arrays_zip("kinds", "item_words", "words").cast(
        "array<struct<kind: string, was: string, now: string>>"
    )
    slots = F.filter(aligned_tokens, lambda token: token.kind.isNotNull())
    # A match has no more windows than its item, which bounds the collect_set sizes.
    item_cols = ("item_id", "item_hash", "item_windows", "is_verbatim", "width")
    matches = hits.groupBy("trace", *item_cols, offset).agg(
        F.min("start").alias("start"),
        F.max(F.col("start") + F.col("width")).alias("end"),
        F.collect_set("start").alias("starts"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(slots)))).alias("slots"),
    )
    min_windows = F.least(
        config.min_percent * F.col("item_windows") / 100, F.lit(config.enough_windows)
    )
    return signatures, (
        matches.withColumn("n_windows", F.size("starts"))
        .withColumn("is_consistent", _is_consistent_substitution(F.col("slots")))
        .withColumn(
            "is_leak", F.col("is_consistent") & (F.col("n_windows") >= min_windows)
        )
    )


def _compute_signatures(
    docs: DataFrame, item_windows: DataFrame, widths: list[int], can_broadcast: bool
) -> DataFrame:
    """Return each document's matching ``windows`` and their digest, the signature (``trace``).

    Documents with no matching window are omitted. Start positions are relative to the first match
    (``origin``), so the surrounding text does not affect the signature.
    """
    tokenized = _with_template(docs.select("doc_id", *document_key(docs), "text"))
    # Only a window's own words go into the join, so a long text is never copied per window.
    windows = _explode_windows(tokenized, widths).select(
        "doc_id", *DOCUMENT_KEY, "key", "start", _slice_window("words").alias("words")
    )
    keys = item_windows.select("key").distinct()
    if can_broadcast:
        windows = windows.join(F.broadcast(keys), "key")
    else:
        windows = lookup_join(
            bloom_prefilter(windows, item_windows, "key"), keys, "key", "inner"
        )
    matched_docs = windows.groupBy("doc_id", *DOCUMENT_KEY).agg(
        F.min("start").alias("origin"),
        F.sort_array(F.collect_set(F.struct("start", "key", "words"))).alias("windows"),
    )
    relative_windows = F.transform(
        "windows", lambda w: w.withField("start", w.start - F.col("origin"))
    )
    return matched_docs.withColumn("windows", relative_windows).withColumn(
        "trace", F.sha2(F.to_json("windows"), 256)
    )


def _with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased ``words``, their ``kinds`` and hashed ``template``.

    Each text produces two rows; the ``is_verbatim`` row has no placeholders. The lowest bit of a
    token's hash is set if the token is a placeholder.
    """

    def classify_token(token: Column, word: Column) -> Column:
        is_number = ((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS)
        is_multiword = word.contains(" ") | word.contains("-")
        return (
            F.when(is_number | is_multiword & word.rlike(f"^{_NUMBER}"), NUMBER)
            .when(word.isin(UNITS), UNIT)
            .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
        )

    def tokenize(text: Column, pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(f"(?![ ,.])(?:{pattern})"), 0)

    def if_verbatim(verbatim: Column, template: Column) -> Column:
        return F.when(F.col("is_verbatim"), verbatim).otherwise(template)

    def hash_token(word: Column, placeholder: Column) -> Column:
        word_hash = F.xxhash64(word).bitwiseAND(-2)
        return F.when(placeholder.isNull(), word_hash).otherwise(
            F.xxhash64(placeholder).bitwiseOR(1)
        )

    text = null_to_empty("text")
    null_kinds = F.array_repeat(F.lit(None).cast("string"), F.size("tokens"))
    lowercased = F.transform("tokens", lambda token: F.lower(token))
    return (
        df.withColumn("is_verbatim", F.explode(F.lit([True, False])))
        .withColumn(
            "tokens",
            if_verbatim(
                tokenize(F.lower(text), _TOKEN), tokenize(text, _TEMPLATE_TOKEN)
            ),
        )
        .withColumn("words", if_verbatim(F.col("tokens"), lowercased))
        .withColumn(
            "kinds",
            if_verbatim(null_kinds, F.zip_with("tokens", "words", classify_token)),
        )
        .withColumn("template", F.zip_with("words", "kinds", hash_token))
        .drop("text", "tokens")
    )


def _explode_windows(df: DataFrame, widths: list[int]) -> DataFrame:
    """Emit the ``width``, ``start`` and ``key`` of every window that is not mostly placeholders.

    All widths share one expression. With one per width, the generated method would be too long for
    the JVM to compile.
    """

    def token_at(offset: int) -> Column:
        value = F.col("template")[F.col("start") + offset]
        return value if offset < min(widths) else F.when(offset < F.col("width"), value)

    # The hash skips the nulls past a window's end, so a key does not depend on the other widths.
    tokens = [token_at(offset) for offset in range(max(widths))]
    n_placeholders = reduce(
        add, (F.coalesce(value, F.lit(0)).bitwiseAND(1) for value in tokens)
    )
    max_placeholders = F.greatest(
        F.col("width") - _MIN_LITERAL_WORDS, F.col("width") / 2
    )
    key = F.when(n_placeholders <= max_placeholders, F.xxhash64("is_verbatim", *tokens))
    last_start = F.size("template") - F.col("width")
    return (
        df.withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        # Filters are not pushed down through a generator, so the key is evaluated only once.
        .withColumn("key", F.explode(F.array(key)))
        .filter("key IS NOT NULL")
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))


def _benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    # Names cannot be detected in an all-caps or lower-case copy, so also index items in lower case.
    case_variants = benchmark.select(
        "item_id",
        F.xxhash64("text").alias("item_hash"),
        F.explode(F.array_distinct(F.array("text", F.lower("text")))).alias("spelling"),
    )
    items = _with_template(case_variants.withColumnRenamed("spelling", "text"))
    return (
        _explode_windows(items, list(range(1, config.window + 1)))
        .filter(F.col("width") == F.least(F.size("template"), F.lit(config.window)))
        .filter(F.col("is_verbatim") | (F.size("template") >= config.min_tokens))
        .groupBy(
            "key",
            "item_id",
            "item_hash",
            "is_verbatim",
            (F.size("template") - F.col("width") + 1).alias("item_windows"),
            F.col("start").alias("item_start"),
            "width",
            _slice_window("words").alias("item_words"),
        )
        # When both case variants produce the same key, max picks the one with name placeholders.
        .agg(F.max(_slice_window("kinds")).alias("kinds"))
    )


def _is_consistent_substitution(slots: Column) -> Column:
    names = F.filter(slots, lambda slot: slot.kind == NAME)
    has_single_replacement = F.size(F.array_distinct(slots.was)) == F.size(slots)
    return has_single_replacement & (
        F.size(F.array_distinct(names.now)) == F.size(names)
    )
