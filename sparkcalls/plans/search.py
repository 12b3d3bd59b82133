"""Answer logged free-text searches with the listings whose words match them best (BM25).

Listings are dealt to blocks that a task can hold, and so are searches. Where
two blocks meet, each search's scores are summed in memory and only its best
listings are passed on, so no row is ever made for a listing and a search that
merely share a word. Searches for the same words are scored once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.operators.ranking import top_k_per_group
from sparkcalls.operators.sinks import write_table
from sparkcalls.plans.calls import parse_whole_json, unique_calls
from sparkcalls.plans.listings import LISTING_LATEST_SNAPSHOT_SQL, latest_listings
from sparkcalls.plans.spellings import composed
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import listings as read_listings
from sparkcalls.sources.tables import tool_calls as read_calls

#: Words of texts, or of searches, that a task holds at once, about.
BLOCK = 1_000_000


def words(text: Column) -> Column:
    """The unbroken runs of letters and digits in a text, in lower case and with composed accents."""
    return F.regexp_extract_all(F.lower(composed(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def logged_searches(calls: DataFrame) -> DataFrame:
    """``call_id`` and ``wanted``, the different words of every search with a text to search for."""
    query = F.try_variant_get(parse_whole_json(F.col("arguments")), "$.query", "variant")
    asked = unique_calls(calls.where("function_name = 'search_listings'")).withColumn("query", query)
    text = F.when(F.schema_of_variant("query") == "STRING", F.try_variant_get("query", "$", "string"))
    return asked.select("call_id", text.alias("query")).dropna().select("call_id", F.array_sort(F.array_distinct(words(F.col("query")))).alias("wanted"))


def score_block(texts: pa.Table, asked: pa.Table, k: int, mean_length: float) -> pa.Table:
    """``search``, ``id`` and ``score``: the ``k`` best of a block of ``texts`` for each search in ``asked``.

    ``texts`` has ``id``, ``length`` and ``words`` (joined by spaces); ``asked``
    has a row for each ``word`` of a ``search`` with its ``rarity``.
    """
    texts = texts.take(pc.sort_indices(texts["id"], null_placement="at_start"))
    asked = asked.sort_by([("search", "ascending"), ("word", "ascending")])
    terms = pc.unique(asked["word"])
    split = pc.split_pattern(texts["words"], " ").combine_chunks()
    term = pc.index_in(pc.list_flatten(split), value_set=terms)
    searched = pc.is_valid(term)
    place = pc.list_parent_indices(split).filter(searched).to_numpy(zero_copy_only=False)
    term = term.filter(searched).to_numpy(zero_copy_only=False)

    # Where each term stands: its texts lie between two of the bounds.
    n = max(1, len(texts))
    held, f = np.unique(term.astype(np.int64) * n + place, return_counts=True)
    bounds = np.searchsorted(held, np.arange(len(terms) + 1) * n)
    place = held % n
    weight = 2.2 * f / (f + 0.3 + 0.9 * texts["length"].to_numpy()[place] / mean_length)
    # Frequent terms get a weight for every text, which is faster to add and at most eight times as long.
    frequent = {}
    for t in np.flatnonzero(np.diff(bounds) * 8 > n):
        here = slice(bounds[t], bounds[t + 1])
        frequent[t] = np.zeros(n)
        frequent[t][place[here]] = weight[here]

    search, rarity = asked["search"].to_numpy(), asked["rarity"].to_numpy()
    wanted = pc.index_in(asked["word"], value_set=terms).to_numpy()
    starts = np.flatnonzero(np.diff(search, prepend=-1))
    places, scores = [], []
    for start, end in zip(starts, [*starts[1:], len(search)]):
        total = np.zeros(n)
        for t, rare in zip(wanted[start:end], rarity[start:end]):
            if t in frequent:
                total += rare * frequent[t]
            else:
                here = slice(bounds[t], bounds[t + 1])
                total[place[here]] += rare * weight[here]
        # The k-th best of some texts is a score that the k best of all reach; rounding may make lower ones equal.
        some = total[::16] if k < n // 16 else total
        least = np.partition(some, -k)[-k] - 1e-6 if k < n else 0
        best = np.flatnonzero(total >= least if least > 0 else total)
        rounded = np.round(total[best], 6)
        order = np.lexsort((best, -rounded))[:k]
        places.append(best[order])
        scores.append(rounded[order])
    return pa.table(
        {
            "search": np.repeat(search[starts], [len(p) for p in places]),
            "id": texts["id"].take(pa.array(np.concatenate([np.zeros(0, np.int64), *places]))),
            "score": np.concatenate([np.zeros(0), *scores]),
        }
    )


def matches_by_block(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``search``, ``id`` and ``score``: for each search, the ``k`` best of every block of ``texts``.

    ``asked`` has a row for each ``word`` of a ``search``, a number from 0.
    """
    every = texts.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("length"), F.sum(F.size("words")).alias("words")).first()
    text_blocks = 1 + (every["words"] or 0) // BLOCK
    search_blocks = 1 + asked.count() // BLOCK
    terms = asked.select("word").distinct()
    holding = texts.select(F.explode(F.array_distinct("words")).alias("word")).join(terms, "word").groupBy("word").agg(F.count("*").alias("n"))
    rarity = holding.select("word", F.log(1 + (every["n"] - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    mean_length = every["length"] or 1.0

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def share(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(count)).cast("int")

    dealt = texts.select("id", F.size("words").cast("double").alias("length"), F.array_join("words", " ").alias("words"))
    dealt = dealt.withColumn("text_block", share("id", text_blocks)).withColumn("search_block", each(search_blocks))
    sent = asked.join(rarity, "word").withColumn("search_block", share("search", search_blocks)).withColumn("text_block", each(text_blocks))
    meeting = ["text_block", "search_block"]
    return (
        dealt.groupBy(meeting)
        .cogroup(sent.groupBy(meeting))
        .applyInArrow(
            lambda some, searches: score_block(some, searches, k, mean_length),
            f"search long, id {texts.schema['id'].dataType.simpleString()}, score double",
        )
    )


def best_matches(texts: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """``wanted``, ``rank``, ``id`` and ``score``: the ``k`` best of ``texts`` (``id``, ``words``) for each different ``wanted``.

    A text without any of the words is no match. Scores are rounded to six
    decimals, and ties go to the lower id. Words hold no spaces. ``texts`` is
    read three times.
    """
    different = searches.select("wanted").distinct().withColumn("search", F.monotonically_increasing_id())
    different = write_table(different, new_work_dir(searches.sparkSession, "different_searches"))
    found = matches_by_block(texts, different.select("search", F.explode("wanted").alias("word")), k)
    best = top_k_per_group(found, ["search"], [F.desc("score"), F.asc("id")], k)
    return best.join(different, "search").select("wanted", "rank", "id", "score")


def listing_text_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` listings whose title and description match each logged search best.

    Calls without a text to search for are ignored, and a search whose words no
    listing holds has no rows.
    """
    searches = logged_searches(read_calls(spark, tables_dir).select("call_id", "function_name", "arguments"))
    searches = write_table(searches, new_work_dir(spark, "searches"))
    rows = latest_listings(read_listings(spark, tables_dir).select("id", "last_scraped", "name", "description"))
    texts = write_table(rows.select("id", words(F.concat_ws(" ", "name", "description")).alias("words")), new_work_dir(spark, "listing_words"))
    return searches.join(best_matches(texts, searches, k), "wanted").select("call_id", "rank", "id", "score")


LISTING_TEXT_SEARCH_SQL = rf"""
WITH q AS (SELECT DISTINCT call_id, unnest(regexp_extract_all(lower(nfc_normalize(arguments ->> '$.query')), '[\p{{L}}\p{{Nd}}]+')) AS word
           FROM (SELECT call_id, CASE WHEN json_valid(arguments) THEN arguments END AS arguments FROM tool_calls
                 WHERE function_name = 'search_listings')
           WHERE json_type(arguments, '$.query') = 'VARCHAR'),
t AS (SELECT id, regexp_extract_all(lower(nfc_normalize(concat_ws(' ', name, description))), '[\p{{L}}\p{{Nd}}]+') AS words
      FROM ({LISTING_LATEST_SNAPSHOT_SQL})),
f AS (SELECT id, word, len(any_value(words)) AS l, count(*) AS f FROM (SELECT id, words, unnest(words) AS word FROM t) GROUP BY id, word),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
s AS (SELECT call_id, id, round(sum(ln(1 + ((SELECT count(*) FROM t) - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 0.3 + 0.9 * l / (SELECT avg(len(words)) FROM t))), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word) GROUP BY call_id, id)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY score DESC, id)::INT AS rank, id, score
FROM s QUALIFY rank <= 10"""
