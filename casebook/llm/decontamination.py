"""Find benchmark items in the item-sized windows of documents, with built-in functions.

Joins on shingles pair each window with every item that it may be similar enough to, and the exact
weighted similarity of their shingles decides. Each window and each item also gets a 64-bit SimHash
fingerprint. If a caller gives a radius, a multi-index over blocks of bits (Norouzi et al., 2012)
makes the pairs instead, of the fingerprints within that radius.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
)

from casebook.llm import corpus
from casebook.operators.joins import Lookup
from casebook.sources.workspace import checkpoint

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# The index lists each block of an item's fingerprint with up to this many bits flipped.
_MAX_BIT_FLIPS = 2

# Weights are whole multiples of its inverse, so that sums do not depend on their order.
_WEIGHT_SCALE = 1 << 20

_SIMHASH_SQL = """aggregate(sequence(0, 63), 0L, (bits, bit) -> bits | shiftleft(
    bigint(2 * size(filter(shingles, hash -> getbit(hash, bit) = 1)) > size(shingles)), bit))"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int | None = None,
) -> DataFrame:
    """The best window of each document for each item of `benchmark` (`item_id`, `text`) it has.

    Gives `doc_id`, `item_id`, `similarity`, the fingerprints' `distance`, and the window as word
    numbers from `start` up to `end`. Words are lower-cased runs of letters and digits. A window has
    as many words as the item, or is the whole of a shorter document.

    The similarity is the weighted Jaccard index of the two bags of shingles. A shingle of the item
    weighs its inverse frequency among items, so wording that many items share proves little; a
    shingle that only the window has weighs as much as the rarest.

    Every item with a window that reaches `threshold` is found. A `radius` narrows the result to
    fingerprints at most so many bits apart, which loses edited items: similar bags of shingles can
    have distant fingerprints, above all where items share wording.

    An item shorter than a shingle must occur whole, and one without words matches nothing.
    Repeated rows of either table give one result.
    """
    return _find_leaks_by_doc_key(
        docs, benchmark, shingle_words, threshold, radius
    ).selectExpr("identity.doc_id", "item_id", "similarity", "distance", "start", "end")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int | None = None,
) -> DataFrame:
    """Say for each row whether it is `contaminated`, by which `item_ids`, and how similarly.

    Every input row has a result, also with a null or repeated id. A null or empty text is clean,
    as is every text if the benchmark is empty. Other columns are ignored.
    """
    leaks = _find_leaks_by_doc_key(
        docs, benchmark, shingle_words, threshold, radius
    ).groupBy("identity")
    found = leaks.agg(
        expr("collect_set(item_id) AS ids"), expr("max(similarity) similarity")
    )
    rows = docs.select(corpus.doc_key().alias("identity"))
    return (
        Lookup(found, "identity")
        .onto(rows)
        .selectExpr(
            "identity.doc_id",
            "similarity IS NOT NULL AS contaminated",
            "array_sort(coalesce(ids, array())) AS item_ids",
            "coalesce(similarity, 0D) AS similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int | None = None,
) -> DataFrame:
    """The rows in which `find_leaks` finds nothing, with all their columns."""
    leaks = _find_leaks_by_doc_key(docs, benchmark, shingle_words, threshold, radius)
    return corpus.filter_by_keep_flags(
        docs, leaks.selectExpr("identity", "false AS kept")
    )


def _find_leaks_by_doc_key(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    radius: int | None,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 <= (radius or 0) <= 64:
        raise ValueError(
            "Needs a word per shingle, a threshold up to 1 and a radius up to 64 bits"
        )
    items = _prepare_benchmark_items(benchmark, shingle_words)
    windows = _build_windows(docs, items, shingle_words, threshold)
    n_items = items.count()
    bags = _build_shingle_lookup(items, n_items)
    if radius is None:
        candidates = _find_prefix_filter_candidates(windows, bags.table, threshold)
    else:
        candidates = _find_simhash_candidates(windows, items, radius)
    matches = _score_candidates(candidates, windows, bags, n_items).filter(
        col("similarity") >= threshold
    )
    best = matches.groupBy("identity", "item").agg(
        expr(
            "max_by(struct(similarity, distance, start, end), (similarity, -start)) AS best"
        )
    )
    named = Lookup(items.select("item", "item_ids"), "item").onto(best, "inner")
    return named.select(
        "identity", explode("item_ids").alias("name"), "best.*"
    ).selectExpr("* EXCEPT (name)", "name.item_id")


def _tokenize_text() -> Column:
    return regexp_extract_all(lower(corpus.text()), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _shingle_hash_sql(position: str, shingle_words: int) -> str:
    """SQL for the hash of the `width` words from a position; the hash skips nulls."""
    words = (
        f"if({i} < width, words[{position} + {i}], NULL)" for i in range(shingle_words)
    )
    return f"xxhash64({', '.join(words)})"


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """One row for each distinct sequence of words, with `size` shingles of `width` words."""
    worded = (
        benchmark.select("item_id", _tokenize_text())
        .filter("size(words) > 0")
        .groupBy("words")
    )
    items = worded.agg(collect_set(struct("item_id")).alias("item_ids")).selectExpr(
        "item_ids",
        f"least(size(words), {shingle_words}) AS width",
        "size(words) - width + 1 AS size",
        "words",
    )
    shingles = f"transform(sequence(0, size - 1), i -> {_shingle_hash_sql('i', shingle_words)})"
    items = items.withColumn("shingles", expr(shingles)).drop("words")
    return _with_fingerprints(items, "item")


def _build_windows(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """The fingerprinted windows of every item size, but for those that provably cannot win."""
    texts = docs.select(corpus.doc_key().alias("identity"), corpus.text().alias("text"))
    places = _find_candidate_positions(texts, items, shingle_words, threshold)
    chosen = (
        Lookup(places, "identity")
        .onto(texts, "inner")
        .select("identity", "places", _tokenize_text())
    )
    windows = chosen.selectExpr("identity", "words", "inline(places)").selectExpr(
        "identity",
        "width",
        "size",
        "start",
        "end",
        "slice(words, start + 1, end - start) AS words",
    )
    shingles = f"transform(sequence(0, size(words) - width), i -> {_shingle_hash_sql('i', shingle_words)})"
    windows = windows.distinct().withColumn("shingles", expr(shingles)).drop("words")
    return _with_fingerprints(windows, "window")


def _with_fingerprints(shingled: DataFrame, number: str) -> DataFrame:
    """Store rows with the SimHash of their `shingles`, numbered so that they can be referred to."""
    numbered = shingled.withColumn(number, monotonically_increasing_id())
    return checkpoint(numbered.withColumn("fingerprint", expr(_SIMHASH_SQL)))


def _find_candidate_positions(
    texts: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """For each document, the `places` of the windows that are worth a fingerprint.

    A window's similarity is at most the share of its shingles that items of its size have, and it
    does not fall when a first shingle that they lack is shifted out. So only windows dense in such
    shingles count, and of those only the ones that begin with one or end with the document.
    """
    widths = [row.width for row in items.select("width").distinct().collect()]
    positions = texts.select("identity", _tokenize_text()).select(
        "*", explode(lit(widths).cast("array<int>")).alias("width")
    )
    positions = positions.selectExpr(
        "*", "size(words) - width + 1 AS total"
    ).selectExpr(
        "*", "explode(if(total > 0, sequence(0, total - 1), array())) AS position"
    )
    shingles = positions.selectExpr(
        "* EXCEPT (words)", f"{_shingle_hash_sql('position', shingle_words)} AS shingle"
    )
    known = items.select("size", explode("shingles").alias("shingle")).distinct()
    hits = Lookup(known, "shingle").onto(shingles, "inner")
    hits = hits.groupBy("identity", "width", "size", "total")
    hits = hits.agg(sort_array(collect_set("position")).alias("hits")).selectExpr(
        "*",
        "least(size, total) AS length",
        f"int(ceil({threshold}D * length - 1e-9)) AS needed",
    )
    dense = "filter(hits, (hit, i) -> get(hits, i + needed - 1) < hit + length)"
    fitted = f"array_distinct(transform({dense}, hit -> least(hit, total - length)))"
    starts = hits.selectExpr("*", f"explode({fitted}) AS start")
    place = "struct(width, size, start, start + length + width - 1 AS end)"
    return starts.groupBy("identity").agg(expr(f"collect_list({place}) AS places"))


def _idf_weight(n_items: int, frequency: Column) -> Column:
    return F.round(_WEIGHT_SCALE * log1p(n_items / frequency)).cast("long")


def _build_shingle_lookup(items: DataFrame, n_items: int) -> Lookup:
    """For each `entry`, an item and one of its shingles, the count `wanted` and the `weight`."""
    shingles = items.select(
        "item", "size", "fingerprint", explode("shingles").alias("shingle")
    )
    bags = shingles.groupBy(*shingles.columns).agg(count("*").alias("wanted"))
    weights = bags.groupBy("shingle").agg(
        _idf_weight(n_items, count("*")).alias("weight")
    )
    entries = bags.join(weights, "shingle").withColumn(
        "entry", struct("item", "shingle")
    )
    return Lookup(entries.drop("item", "shingle"), "entry")


def _find_prefix_filter_candidates(
    windows: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Every `window` and `item` of one size whose similarity may reach the threshold.

    Such a window holds at least that share of the item's weight. The item's commonest shingles
    cannot supply it while they weigh less together, so the window has one of the others. Only
    those are indexed, which keeps wording that many items share from pairing a window with all.
    """
    summed = bags.select("entry.*", "*").selectExpr(
        "*",
        "sum(wanted * weight) OVER (PARTITION BY item ORDER BY weight, shingle) AS so_far",
        "sum(wanted * weight) OVER (PARTITION BY item) AS item_weight",
    )
    slot = "xxhash64(size, shingle) AS slot"
    rare = summed.filter(col("so_far") / col("item_weight") >= threshold)
    index = rare.selectExpr(slot, "item", "fingerprint AS wanted")
    probes = windows.withColumn("shingle", explode("shingles"))
    met = Lookup(index, "slot").onto(
        probes.selectExpr(slot, "window", "fingerprint"), "inner"
    )
    pairs = met.selectExpr(
        "window", "item", "bit_count(fingerprint ^ wanted) AS distance"
    )
    return pairs.distinct()


def _find_simhash_candidates(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Every `window` and `item` of one size whose fingerprints are within the radius.

    Cut into `radius // (_FLIPS + 1) + 1` blocks, such fingerprints differ by at most `_FLIPS` bits
    in one of them. The index holds all those variants of each item, so an equi-join finds them.
    """
    blocks = radius // (_MAX_BIT_FLIPS + 1) + 1
    masks, variants = [], []
    for block in range(blocks):
        bits = [
            1 << bit if bit < 63 else -(1 << 63) for bit in range(block, 64, blocks)
        ]
        flips = (
            sum(some)
            for n in range(radius // blocks + 1)
            for some in combinations(bits, n)
        )
        masks.append(f"{sum(bits)}L")
        listed = ", ".join(f"{flip}L" for flip in flips)
        variants.append(f"({masks[-1]} AS mask, array({listed}) AS flips)")

    index = items.selectExpr("*", f"inline(array({', '.join(variants)}))")
    index = index.selectExpr("*", "explode(flips) AS flip").selectExpr(
        "xxhash64(width, size, mask, (fingerprint ^ flip) & mask) AS slot",
        "item",
        "fingerprint AS wanted",
    )
    probes = windows.selectExpr(
        "*", f"explode(array({', '.join(masks)})) AS mask"
    ).selectExpr(
        "xxhash64(width, size, mask, fingerprint & mask) AS slot",
        "window",
        "fingerprint",
    )
    met = Lookup(index, "slot").onto(probes, "inner")
    near = met.selectExpr(
        "window", "item", "bit_count(fingerprint ^ wanted) AS distance"
    )
    return near.filter(col("distance") <= radius).distinct()


def _score_candidates(
    candidates: DataFrame, windows: DataFrame, bags: Lookup, n_items: int
) -> DataFrame:
    """The candidates with their places and their exact `similarity`."""
    entry = struct("item", "shingle").alias("entry")
    totals = bags.table.groupBy("entry.item").agg(
        expr("sum(wanted * weight) AS item_weight")
    )

    pair = ["identity", "item", "distance", "start", "end"]
    found = candidates.join(windows, "window").select(
        *pair, explode("shingles").alias("shingle")
    )
    found = bags.onto(found.groupBy(*pair, entry).count())
    found = found.withColumn("matched", expr("least(count, coalesce(wanted, 0))"))
    sums = found.groupBy(*pair).agg(
        expr("sum(matched * weight) AS shared"), expr("sum(count - matched) AS surplus")
    )
    union = col("item_weight") + col("surplus") * _idf_weight(n_items, lit(1))
    weighed = Lookup(totals, "item").onto(sums, "inner")
    return weighed.withColumn("similarity", col("shared") / union)
