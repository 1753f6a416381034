"""Near-duplicate line removal using an exact set-similarity join.

Each line is represented as the set of its lower-cased words. With every set sorted rarest word
first, two similar sets must share a word in their *prefixes*, so only the prefixes are joined. The
length and positional filters (Xiao et al., 2008) and a bitmap filter (Sandes et al., 2020) then
prune pairs that cannot be similar, and the remaining candidates are verified on their actual words.

One earlier match is enough to remove a line. Each line is therefore compared with the earliest
lines in each posting list first and stops once matched, so a large group of similar lines is never
expanded into all its pairs. Only built-in Spark functions are used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chatterlens.functions.values import prevent_filter_pushdown, unique_column_name
from chatterlens.llm.set_overlaps import exact_fraction, meets_jaccard_threshold
from chatterlens.llm.text_columns import (
    has_words,
    split_lines,
    normalise_whitespace,
    split_words,
)
from chatterlens.operators.joins import lookup_join
from chatterlens.operators.ordering import with_position
from chatterlens.operators.ranking import first_per_key
from chatterlens.storage.scratch import Scratch, materialise, shuffles_released

# Word frequencies are stored in a hash table of one-byte counters, about one per document up to
# this limit. Collisions only overestimate a word's frequency, which cannot change the result.
MAX_TABLE_BITS = 25

# How many of the earliest lines in each posting list to try first, and the growth factor per round.
FIRST_PARTNERS, PARTNER_GROWTH = 4, 16

_DOCUMENT_KEY = ["doc_id", "version"]
_LINE_KEY = [*_DOCUMENT_KEY, "number"]

# One 64-bit bitmap is selective enough for sets up to about this size; larger sets get a second.
_SMALL_SET_SIZE = 80

# Spark interprets lambdas per element but generates code for plain expressions. The bitmap is
# therefore unrolled in blocks for this many keys, and a lambda handles the remaining ones.
_COMPILED_KEYS, _KEYS_PER_BLOCK = 128, 16


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove lines of ``text`` whose Jaccard similarity to an earlier line is >= ``similarity``.

    Lines are ordered by ``doc_id`` and then by position in the text. An earlier line counts as a
    match even if it is itself removed. Adds ``n_lines`` (before removal) and ``n_removed``.

    No rows are dropped. Lines without words are never removed, so null or empty text is unchanged;
    null text has zero lines. Rows with a null id cannot be ordered and are also unchanged.
    Duplicate rows are treated as one document and get the same result; different texts with the
    same id are ordered by checksum.
    """
    threshold = exact_fraction(similarity)
    texts = documents.dropna(subset="doc_id").select(
        "doc_id", _version_hash().alias("version"), "text"
    )
    spark = documents.sparkSession
    with Scratch(spark) as scratch, shuffles_released(spark):
        word_sets = scratch.save(_deduplicate_word_sets(texts, threshold, scratch))
        duplicates = _find_near_duplicate_lines(word_sets, texts, threshold, scratch)
        retained_lines = word_sets.join(duplicates, "line", "left_anti").groupBy(
            *_DOCUMENT_KEY
        )
        retained_lines = materialise(
            retained_lines.agg(collect_list("number").alias("numbers"))
        )
    return _rebuild_documents(documents, retained_lines)


def _version_hash() -> Column:
    """Return a checksum that distinguishes different texts with the same id."""
    return shiftleft(octet_length("text").cast("bigint"), 32) + crc32("text")


def _normalise_line(line_col: str) -> Column:
    return lower(normalise_whitespace(col(line_col)))


def _words(line_col: str) -> Column:
    return split_words(_normalise_line(line_col))


def _word_hashes(line_col: str) -> Column:
    """Return a normalised line's distinct word hashes, excluding the hash of the empty string."""
    hashes = transform(split(line_col, " "), lambda word: xxhash64(word))
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _hash_slot(hash_col: Column, n_bits: int) -> Column:
    return shiftrightunsigned(hash_col, 64 - n_bits).cast("int")


def _build_frequency_table(hashes: DataFrame, n_bits: int, scratch: Scratch) -> Column:
    """Build an array holding the quantised ``log1p`` of the number of hashes in each slot."""
    all_slots = hashes.sparkSession.range(1 << n_bits).select(col("id").cast("int"))
    counts = hashes.groupBy(_hash_slot(hashes[0], n_bits).alias("id")).count()
    level = (
        least(4 * log1p(zeroifnull("count")), lit(127)).cast("tinyint").alias("level")
    )
    pages = (
        all_slots.join(counts, "id", "left")
        .groupBy(shiftright("id", 14).alias("page"))
        .agg(sort_array(collect_list(struct("id", level)))["level"].alias("levels"))
    )
    sorted_pages = sort_array(collect_list(struct("page", "levels")))["levels"]
    return scratch.save(pages).agg(flatten(sorted_pages)).scalar()


def _deduplicate_word_sets(
    texts: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Keep the earliest line for each distinct word set and assign it a surrogate key, ``line``.

    A word's sort key packs its frequency level above its hash, so rare words sort first. The join
    is exact for any fixed word order, so frequencies are counted on the raw text split on spaces.
    """
    n_bits = min(max(texts.count().bit_length(), 12), MAX_TABLE_BITS)
    raw_word_hashes = texts.select(explode(split("text", " "))).select(xxhash64("col"))

    def sort_key(word_hash: Column) -> Column:
        level = col("commonness")[_hash_slot(word_hash, n_bits)].cast("bigint")
        packed = shiftleft(level, 56).bitwiseOR(shiftrightunsigned(word_hash, 8))
        # Keys are never null; marking them non-nullable lets Spark sort them as primitives.
        return coalesce(packed, lit(0))

    # Spark also interprets a lambda's whole input expression, so use separate projections.
    keyed_lines = (
        texts.select(
            *_DOCUMENT_KEY,
            posexplode(split_lines(col("text"))).alias("number", "content"),
        )
        .select(
            *_LINE_KEY,
            prevent_filter_pushdown(_normalise_line("content")).alias("content"),
        )
        .select(*_LINE_KEY, _word_hashes("content").alias("hashes"))
        .select(*_LINE_KEY, prevent_filter_pushdown(col("hashes")).alias("hashes"))
        .filter(F.size("hashes") > 0)
        .withColumn(
            "commonness", _build_frequency_table(raw_word_hashes, n_bits, scratch)
        )
        .select(*_LINE_KEY, sort_array(transform("hashes", sort_key)).alias("keys"))
    )
    size, (numerator, denominator) = F.size("keys"), (1 - threshold).as_integer_ratio()
    max_missing = (size.cast("bigint") * numerator / denominator).cast("int")
    word_sets = keyed_lines.select(
        *_LINE_KEY,
        xxhash64("keys").alias("digest"),
        size.alias("size"),
        _parity_bitmap("1L").alias("bits"),
        when(size > _SMALL_SET_SIZE, _parity_bitmap("({key} >> 6) & 1L")).alias(
            "half_bits"
        ),
        transform(F.slice("keys", 1, max_missing + 1), lambda k: F.hash(k)).alias(
            "prefix"
        ),
    )
    distinct_sets = first_per_key(word_sets, ["digest", "bits"], _LINE_KEY).drop(
        "digest"
    )
    return distinct_sets.withColumn("line", monotonically_increasing_id())


def _parity_bitmap(toggle_sql: str) -> Column:
    """Build a 64-bit XOR bitmap, toggling one bit for each ``{key}`` where ``toggle_sql`` is 1.

    The Hamming distance of two bitmaps is a lower bound on how many of those keys differ.
    """

    def bit_sql(key: str) -> str:
        return f"(({toggle_sql.format(key=key)}) << int({key} & 63L))"

    def block_sql(start: int) -> str:
        keys = (f"get(keys, {start + offset})" for offset in range(_KEYS_PER_BLOCK))
        bits = " ^ ".join(f"coalesce({bit_sql(key)}, 0L)" for key in keys)
        return f"if(size(keys) > {start}, {bits}, 0L)"

    tail_keys = f"slice(keys, {_COMPILED_KEYS + 1}, size(keys))"
    tail_sql = f"aggregate({tail_keys}, 0L, (bits, key) -> bits ^ {bit_sql('key')})"
    return expr(
        " ^ ".join(
            [*map(block_sql, range(0, _COMPILED_KEYS, _KEYS_PER_BLOCK)), tail_sql]
        )
    )


def _max_candidate_size(threshold: Fraction, depth: Column) -> Column:
    """Return the maximum size of a similar set that shares no word before position ``depth``.

    This is the length filter at depth 0 and the positional filter at greater depths.
    """
    numerator, denominator = threshold.as_integer_ratio()
    size = col("size").cast("bigint")
    max_overlap = size - depth
    return floor(max_overlap * (numerator + denominator) / numerator) - size


def _join_side_columns(name: str) -> tuple[Column, Column]:
    """Return the named column from the ``ours`` and ``theirs`` sides of a join."""
    return col(f"ours.{name}"), col(f"theirs.{name}")


def _candidate_pair_filter(threshold: Fraction) -> Column:
    """Build the filter for two postings of a word. Similar pairs pass on their first shared word."""
    size, other_size = (side.cast("bigint") for side in _join_side_columns("size"))
    (max_size, other_max_size), (line, other_line) = _join_side_columns(
        "largest"
    ), _join_side_columns("line")
    full_xor, half_xor = (
        zeroifnull(a.bitwiseXOR(b))
        for a, b in map(_join_side_columns, ("bits", "half_bits"))
    )
    distance = bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor))
    bitmap_filter = meets_jaccard_threshold(
        threshold, shiftright(size + other_size - distance, 1), size, other_size
    )
    return (
        (other_size <= max_size)
        & (size <= other_max_size)
        & bitmap_filter
        & (line != other_line)
    )


def _build_prefix_postings(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of lines keyed by prefix word and band (the set size's bit length).

    Two sets join in the band of the larger one. Each line is therefore indexed from its own band up
    to that of its largest possible match, and is never compared with much longer or shorter lines.
    """
    join_key = F.hash("word", "band")
    size = col("size")
    max_size = _max_candidate_size(threshold, col("depth"))
    min_band, max_band = (
        length(F.bin(n)) for n in (size, _max_candidate_size(threshold, lit(0)))
    )
    return (
        word_sets.withColumn("band", explode(sequence(min_band, max_band)))
        .select("*", posexplode("prefix").alias("depth", "word"))
        .filter(greatest(size, max_size) >= expr("1L << (band - 1)"))
        .select(
            join_key.alias("word"),
            "line",
            "size",
            max_size.alias("largest"),
            "bits",
            "half_bits",
        )
    )


def _find_candidate_postings(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the postings that pass the pair filters with at least one other line.

    The semi-join stops at the first match. Both sides are identical, so the shuffle is reused.
    """
    postings = _build_prefix_postings(word_sets, threshold)
    join_condition = (col("ours.word") == col("theirs.word")) & _candidate_pair_filter(
        threshold
    )
    return postings.alias("ours").join(
        postings.alias("theirs"), join_condition, "left_semi"
    )


def _find_near_duplicate_lines(
    word_sets: DataFrame, texts: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Find near-duplicates, iterating until each line matches or exhausts its earlier candidates."""
    candidates = scratch.save(_find_candidate_postings(word_sets, threshold))
    line_keys, metrics = scratch.save_measured(
        word_sets.select("line", *_LINE_KEY).join(candidates, "line", "left_semi"),
        n=count("*"),
    )
    contents = scratch.save(
        _lookup_line_contents(line_keys, metrics["n"], texts, scratch)
    )
    ranked = with_position(
        candidates.join(line_keys, "line"), _LINE_KEY, ["word"], scratch
    )
    ranked = pending = scratch.save(ranked.drop(*_LINE_KEY))
    matched = ranked.select("line").limit(0)
    position = col("position")
    n_checked = 0
    max_position = FIRST_PARTNERS
    while True:
        later = pending.filter(position > n_checked + 1).alias("ours")
        earlier = ranked.filter(position.between(n_checked + 1, max_position)).alias(
            "theirs"
        )
        pairs = (
            lookup_join(later, earlier, ["word"], ["line"])
            .filter(
                (col("theirs.position") < col("ours.position"))
                & _candidate_pair_filter(threshold)
            )
            .select("ours.line", col("theirs.line").alias("other_line"))
        )
        new_matches = scratch.save(
            _verify_candidate_pairs(pairs.distinct(), contents, threshold)
        )
        matched = matched.union(new_matches)
        remaining = pending.filter(position > max_position + 1).join(
            new_matches, "line", "left_anti"
        )
        pending, metrics = scratch.save_measured(remaining, n_left=count("*"))
        if not metrics["n_left"]:
            return matched
        n_checked = max_position
        max_position = max_position * PARTNER_GROWTH


def _lookup_line_contents(
    line_keys: DataFrame, n_lines: int, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Look up the given lines' ``content``; a hash prefilter avoids shuffling most other lines."""
    n_bits = min((8 * n_lines + 1).bit_length(), MAX_TABLE_BITS)
    key_hash = xxhash64(*_LINE_KEY)
    return (
        texts.select(
            *_DOCUMENT_KEY,
            posexplode(split_lines(col("text"))).alias("number", "content"),
        )
        .filter(
            _build_frequency_table(line_keys.select(key_hash), n_bits, scratch)[
                _hash_slot(key_hash, n_bits)
            ]
            > 0
        )
        .dropDuplicates(_LINE_KEY)
        .join(line_keys, _LINE_KEY)
        .select("line", "content")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, contents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    other_contents = contents.toDF("other_line", "other_content")
    pairs = lookup_join(pairs, other_contents, ["other_line"], ["line"])
    pairs = lookup_join(pairs, contents, ["line"], ["other_line"])
    word_sets = array(
        *(array_distinct(_words(line_col)) for line_col in ("content", "other_content"))
    )
    left, right = col("sets")[0], col("sets")[1]
    overlap, size, other_size = (
        F.size(words).cast("bigint")
        for words in (array_intersect(left, right), left, right)
    )
    set_pairs = pairs.select("line", prevent_filter_pushdown(word_sets).alias("sets"))
    return (
        set_pairs.filter(meets_jaccard_threshold(threshold, overlap, size, other_size))
        .select("line")
        .distinct()
    )


def _rebuild_documents(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each document from its retained lines and any lines without words."""
    match_col, lines_col, kept_col = (
        unique_column_name(documents, name) for name in ("found", "lines", "kept")
    )
    join_condition = (col("doc_id") == col(match_col)["doc_id"]) & (
        _version_hash() == col(match_col)["version"]
    )
    exempt = transform(
        lines_col, lambda line, n: when(isnull("doc_id") | ~has_words(line), n)
    )
    line_numbers = concat(
        array_compact(exempt), coalesce(col(match_col)["numbers"], array())
    )
    return (
        documents.join(
            retained_lines.select(struct("*").alias(match_col)), join_condition, "left"
        )
        .withColumn(lines_col, prevent_filter_pushdown(split_lines(col("text"))))
        .withColumn(kept_col, sort_array(line_numbers))
        .withColumns(
            {
                "text": array_join(
                    transform(kept_col, lambda n: col(lines_col)[n]), "\n"
                ),
                "n_lines": zeroifnull(array_size(lines_col)).cast("bigint"),
                "n_removed": zeroifnull(
                    array_size(lines_col) - array_size(kept_col)
                ).cast("bigint"),
            }
        )
        .drop(match_col, lines_col, kept_col)
    )
