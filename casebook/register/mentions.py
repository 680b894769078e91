"""Extract adverse event mentions from the free text of notifications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from casebook.operators.joins import Lookup
from casebook.register.prepare import suspect_key, get_typed_rows
from casebook.register.schema import KEY

_EVENTS_COLUMN = "ds_evento_adverso"


def uncoded_events(raw: DataFrame) -> DataFrame:
    """Return each valid row's key with every `event` that its text mentions but does not code.

    The vocabulary consists of the events coded in any dated row; `n_coded` counts all rows that
    code the event. Word n-grams matching the event lengths are joined to the vocabulary, so the
    cost does not grow with the number of events.
    """
    coded_rows = _with_coded_events(
        raw.select(suspect_key(), "dt_notificacao", _EVENTS_COLUMN)
    )
    event_counts = (
        coded_rows.withColumn("event", explode("coded"))
        .groupBy("event")
        .agg(expr("count(*) AS n_coded"), expr("count(dt_notificacao) AS n_dated"))
    )
    vocabulary = Lookup(event_counts.filter("n_dated > 0"), "event")
    ngram_sizes = vocabulary.table.selectExpr(
        "collect_set(size(split(event, ' ')))"
    ).first()[0]

    tokenized = _with_coded_events(
        raw.select(KEY, _EVENTS_COLUMN, "ds_reacao_ea")
    ).withColumns(
        {
            "words": _tokenize(col("ds_reacao_ea")),
            "lengths": lit(ngram_sizes).cast("array<int>"),
        }
    )
    ngrams_sql = "transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))"
    by_ngram_size = tokenized.selectExpr(
        "*", "explode(filter(lengths, n -> n <= size(words))) AS n"
    )
    candidates = by_ngram_size.selectExpr(
        KEY, f"explode(array_except({ngrams_sql}, coalesce(coded, array()))) event"
    )
    return vocabulary.onto(candidates, "inner").select(KEY, "event", "n_coded")


def _with_coded_events(raw: DataFrame) -> DataFrame:
    """Return valid rows with their distinct `coded` events, normalized to space-joined tokens."""
    normalized_events = transform(
        array_compact(_EVENTS_COLUMN), lambda item: array_join(_tokenize(item), " ")
    )
    return get_typed_rows(raw, [_EVENTS_COLUMN]).withColumn(
        "coded", array_distinct(normalized_events)
    )


def _tokenize(cleaned_text: Column) -> Column:
    return regexp_extract_all(lower(cleaned_text), lit(r"\w+"), 0)
