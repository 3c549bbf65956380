"""Extract the main text of web pages by removing each host's boilerplate.

A page is a stream of tokens, each a sentence or a shorter segment between separators or tags. A run
is a token sequence that meets the length threshold, but would not without its first or without its
last token. Every repeat of at least that length is covered by repeated runs, so counting the pages
per run finds them all.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest

from mintlake.llm.arrays import lengths_to_offsets, expand_ranges, find_runs
from mintlake.llm.corpus import null_to_empty, make_text_udf
from mintlake.llm.markup import COMMON, EVERYWHERE, SHARED, UNIQUE, Page, parse_page
from mintlake.llm.suffixes import build_suffix_array, append_separators
from mintlake.operators.joins import lookup_join
from mintlake.scratch import materialize

_TOKEN_BOUNDARY = re.compile(r" (?<=[.!?;:|·•。！？] )")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN_COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "run": pa.int64(), "n_pages": pa.int64()}
)


@dataclass(frozen=True)
class ExtractionConfig:
    """Boilerplate detection thresholds and per-task shard size limits.

    A repeat must span at least ``run_words`` words, with each token boundary counting as one word.
    A block's page frequency is that of the repeats covering most of its words. The block is
    boilerplate if it appears on at least ``min_pages`` pages. Articles quote each other, so inside
    a declared article the threshold is ``article_pages`` pages and ``article_percent`` of the host.

    Pages that share their main text count as one. A page's own text is its least frequent
    ``own_words`` words, or ``own_percent`` of its words if those are unique to the page. The two
    shard size limits do not affect the result.
    """

    run_words: int = 6
    min_pages: int = 3
    article_pages: int = 8
    article_percent: int = 80
    own_words: int = 20
    own_percent: int = 20
    shard_pages: int = 256
    shard_bytes: int = 8 << 20


class _TokenStreams(NamedTuple):
    """Token hashes and word counts concatenated across pages, with block and page offsets."""

    tokens: np.ndarray
    words: np.ndarray
    blocks: np.ndarray
    pages: np.ndarray


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of every page, dropping other columns.

    Each page is parsed once and assigned to a shard of its host. A suffix array over a shard's
    token streams gives the distinct page count of every run, and those counts are summed over the
    host's shards. Blocks covered by repeats are removed, as are those excluded by their markup (see
    ``markup``). The rest are kept intact and joined with newlines. All hosts use this code path.

    Null HTML produces empty text. A page whose URL is null or has no host is cleaned using only its
    markup. Pages with identical HTML, such as duplicate rows, count once and get the same text.
    Empty input returns no rows.
    """
    shards = _assign_shards(pages, config).groupBy("shard")
    run_counts = shards.applyInArrow(
        lambda shard: _count_runs(shard, config), from_arrow_schema(_RUN_COUNTS_SCHEMA)
    )
    # A run has at most one row per shard, and only repeated runs are shuffled back to their shards.
    total_pages = F.sum("n_pages").over(Window.partitionBy("run"))
    repeated_runs = run_counts.withColumn("n_pages", total_pages).where("n_pages > 1")
    output_schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return shards.cogroup(repeated_runs.groupBy("shard")).applyInArrow(
        lambda shard, counts: _clean_shard(shard, counts, config), output_schema
    )


def _assign_shards(pages: DataFrame, config: ExtractionConfig) -> DataFrame:
    """Parse each ``page`` and assign it a ``shard``.

    Duplicate pages are co-located by their ``content`` hash, and salted across shards if they
    exceed the size limit. Only the duplicates in one shard are marked ``counted``.
    """
    keyed_pages = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        _host_hash().alias("host"),
        F.xxhash64(null_to_empty("html")).alias("content"),
        F.xxhash64("page_id", "url").alias("draw"),
    )
    size = F.greatest(
        F.octet_length("html"), F.lit(config.shard_bytes // config.shard_pages)
    )
    content_sizes = materialize(
        keyed_pages.groupBy("host", "content").agg(
            F.sum(size).alias("size"), F.min("draw").alias("first")
        )
    )
    n_shards = F.ceil(F.col("size") / config.shard_bytes)
    host_sizes = content_sizes.groupBy("host").agg(F.sum("size").alias("size"))
    large_hosts = materialize(
        host_sizes.select("host", n_shards.alias("n_shards")).where("n_shards > 1")
    )
    skewed_content = materialize(
        content_sizes.withColumn("n_parts", n_shards).where("n_parts > 1").drop("size")
    )

    salted_key = "struct(content, pmod(draw, n_parts) AS part)"
    shard_sql = f"IF(n_parts IS NULL, xxhash64(host, pmod(content, n_shards)), xxhash64(host, {salted_key}))"
    return lookup_join(
        lookup_join(keyed_pages, large_hosts, "host"),
        skewed_content,
        ["host", "content"],
    ).select(
        F.expr(shard_sql).alias("shard"),
        "page_id",
        "url",
        "host",
        "content",
        F.expr("pmod(draw, n_parts) <=> pmod(first, n_parts) AND host != 0 AS counted"),
        make_text_udf(_parse_and_compress, pa.binary())("html").alias("page"),
    )


def _host_hash() -> Column:
    """Return a hash of the URL's lower-cased host, or zero if it has none."""
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)", 1
    )
    host_hash = F.xxhash64(F.translate(host, ascii_uppercase, ascii_lowercase))
    return F.when(host != "", host_hash).otherwise(0)


def _parse_and_compress(html: str) -> bytes:
    return zlib.compress(json.dumps(parse_page(html), ensure_ascii=False).encode(), 1)


def _unpack_pages(shard: pa.Table) -> tuple[list[Page], np.ndarray]:
    """Return a shard's distinct pages and each row's index into them."""
    _, first_indices, row_to_page = np.unique(
        shard["content"].to_numpy(), return_index=True, return_inverse=True
    )
    compressed = shard["page"].take(first_indices).to_pylist()
    return [
        Page(*json.loads(zlib.decompress(page))) for page in compressed
    ], row_to_page


def _build_token_streams(pages: list[Page], host: int) -> _TokenStreams:
    """Tokenize the pages and hash each token.

    Declared text uses a separate hash seed, so a title is not removed for appearing in title lists.
    """
    tokens, word_counts, block_sizes = [], [], []
    for page in pages:
        for text, is_declared in zip(page.texts, page.declared()):
            segments, seed = _TOKEN_BOUNDARY.split(text), (host + is_declared) % 2**64
            tokens += [xxh3_64_digest(segment, seed) for segment in segments]
            word_counts += [segment.count(" ") + 1 for segment in segments]
            block_sizes.append(len(segments))
    block_offsets = lengths_to_offsets(block_sizes)
    page_offsets = block_offsets[
        lengths_to_offsets([len(page.texts) for page in pages])
    ]
    return _TokenStreams(
        np.frombuffer(b"".join(tokens), np.uint64),
        np.array(word_counts, int),
        block_offsets,
        page_offsets,
    )


def _hash_runs(
    streams: _TokenStreams, run_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, token count and hash of every run."""
    word_offsets = lengths_to_offsets(streams.words + 1)
    boundaries = np.arange(len(streams.tokens) + 1)
    starts = np.append(
        boundaries, np.searchsorted(word_offsets, word_offsets - run_words) - 1
    )
    ends = np.append(
        np.searchsorted(word_offsets, word_offsets + run_words, "right"), boundaries
    )
    page_ends = streams.pages.take(
        np.searchsorted(streams.pages, starts, "right"), mode="clip"
    )
    spans = (starts * len(boundaries) + ends - starts)[
        (starts >= 0) & (ends <= page_ends)
    ]
    starts, lengths = np.divmod(np.unique(spans), len(boundaries))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        active = lengths > offset
        hashes[active] = (
            hashes[active] * _HASH_MULTIPLIER + streams.tokens[starts[active] + offset]
        )
    return starts, lengths, hashes.view(np.int64)


def _count_runs(shard: pa.Table, config: ExtractionConfig) -> pa.Table:
    """Count a shard's ``counted`` pages per run. The row keyed by the host hash holds the total."""
    (pages, row_to_page), host = _unpack_pages(shard), shard["host"][0].as_py()
    is_counted = np.bincount(row_to_page, shard["counted"].to_numpy()) > 0
    streams = _build_token_streams(pages, host)
    starts, lengths, hashes = _hash_runs(streams, config.run_words)
    run_to_page = np.searchsorted(streams.pages, starts, "right") - 1
    token_ids = append_separators(
        np.unique(streams.tokens, return_inverse=True)[1], streams.pages
    )
    suffixes, ranks = build_suffix_array(token_ids)

    # Identical runs of a given length fall in one suffix array interval, whose suffixes share a
    # prefix of that length.
    runs = [[host]]
    counts = [[is_counted.sum()]]
    is_interval_start = np.zeros(len(token_ids), bool)
    for length in range(1, lengths.max(initial=0) + 1):
        is_interval_start[1:] |= (
            np.diff(token_ids.take(suffixes + length - 1, mode="clip")) != 0
        )
        run_indices = np.flatnonzero(lengths == length)
        intervals = np.cumsum(is_interval_start)[
            ranks[starts[run_indices] + run_to_page[run_indices]]
        ]
        unique_indices = np.unique(
            intervals * len(pages) + run_to_page[run_indices], return_index=True
        )[1]
        group_starts, _ = find_runs(intervals[unique_indices])
        runs.append(hashes[run_indices[unique_indices[group_starts]]])
        counts.append(
            np.add.reduceat(
                is_counted[run_to_page[run_indices[unique_indices]]],
                group_starts,
                dtype=np.int64,
            )
        )
    runs = np.concatenate(runs)
    counts = np.concatenate(counts)
    return pa.table(
        [pa.repeat(shard["shard"][0], len(runs)), runs, counts], _RUN_COUNTS_SCHEMA
    )


def _clean_shard(
    shard: pa.Table, counts: pa.Table, config: ExtractionConfig
) -> pa.Table:
    (pages, row_to_page), host = _unpack_pages(shard), shard["host"][0].as_py()
    page_counts = dict(zip(counts["run"].to_pylist(), counts["n_pages"].to_pylist()))
    block_freqs = _block_page_frequencies(
        _build_token_streams(pages, host), page_counts, config.run_words
    )
    freqs_by_page = np.split(
        block_freqs, lengths_to_offsets([len(page.texts) for page in pages])[1:-1]
    )
    texts = [
        "\n".join(
            page.main_blocks(
                _grade_block_repetition(page, freqs, page_counts.get(host, 1), config)
            )
        )
        for page, freqs in zip(pages, freqs_by_page)
    ]
    return shard.select(["page_id", "url"]).append_column(
        "text", pa.array(texts).take(row_to_page)
    )


def _block_page_frequencies(
    streams: _TokenStreams, page_counts: dict[int, int], run_words: int
) -> np.ndarray:
    """Return, per block, the highest page frequency reached by runs covering most of its words."""
    starts, lengths, hashes = _hash_runs(streams, run_words)
    run_freqs = np.array([page_counts.get(run, 1) for run in hashes.tolist()], int)
    token_freqs = np.ones(len(streams.tokens), int)
    np.maximum.at(
        token_freqs, expand_ranges(starts, lengths), np.repeat(run_freqs, lengths)
    )
    sizes = np.diff(streams.blocks)
    freq_order = np.lexsort((-token_freqs, np.repeat(np.arange(len(sizes)), sizes)))
    word_offsets = lengths_to_offsets(streams.words[freq_order])
    midpoints = (
        word_offsets[streams.blocks[:-1]] + word_offsets[streams.blocks[1:]]
    ) // 2
    return token_freqs[
        freq_order[np.searchsorted(word_offsets, midpoints, "right") - 1]
    ]


def _grade_block_repetition(
    page: Page, block_freqs: np.ndarray, n_host_pages: int, config: ExtractionConfig
) -> Iterator[int]:
    """Yield each block's repetition level, counting pages that share this page's text as one."""
    n_copies = _count_page_copies(page, block_freqs.tolist(), config)
    for freq in block_freqs.tolist():
        n_pages = freq - n_copies + 1
        is_sitewide = 100 * freq >= config.article_percent * n_host_pages
        if n_pages >= config.article_pages and is_sitewide:
            yield EVERYWHERE
        else:
            yield (
                COMMON
                if n_pages >= config.min_pages
                else SHARED if n_pages > 1 else UNIQUE
            )


def _count_page_copies(
    page: Page, block_freqs: list[int], config: ExtractionConfig
) -> int:
    """Count the pages that contain this page's own text: more than one if it is duplicated."""
    word_counts = page.plain_words()
    cumulative_words = 0
    min_unique_words = config.own_percent * sum(word_counts) / 100
    for freq, n_words in sorted(zip(block_freqs, word_counts)):
        cumulative_words += n_words
        if (
            cumulative_words >= config.own_words
            or freq == 1
            and cumulative_words >= min_unique_words
        ):
            return freq
    return 1
