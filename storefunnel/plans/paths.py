"""Which categories lead to a purchase: buyers shared between categories, and the paths that sessions take."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefunnel.functions.expressions import label_count, ratio, top_level_category
from storefunnel.operators.funnel import only_events
from storefunnel.plans.funnel_reports import store_events
from storefunnel.schema import PURCHASE, VIEW
from storefunnel.sources.events import written


def visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of top-level categories, how many users who view the one also purchase in the other.

    Each user is one row with the categories seen and bought in, so the pairs
    made are bounded by the store's categories and not by a user's events.
    """
    events = only_events(store_events(spark, data_dir), [VIEW, PURCHASE]).where("category_code is not null")
    category = top_level_category("category_code").alias("category")
    found = events.groupBy("user_id", category).agg((label_count(VIEW) > 0).alias("visited"), (label_count(PURCHASE) > 0).alias("bought"))
    found = written(found, "user_categories")
    totals = found.groupBy("category").agg(F.count_if("visited").alias("visitors"), F.count_if("bought").alias("buyers"))
    users = found.groupBy("user_id").agg(
        F.collect_list(F.when(F.col("visited"), F.col("category"))).alias("visited"),
        F.collect_list(F.when(F.col("bought"), F.col("category"))).alias("bought"),
    )
    pairs = users.select(F.explode("visited").alias("visited_category"), "bought")
    pairs = pairs.select("visited_category", F.explode("bought").alias("bought_category"))
    both = pairs.groupBy("visited_category", "bought_category").agg(F.count("*").alias("visitors_who_bought"))
    both = both.join(totals.select(F.col("category").alias("visited_category"), "visitors"), "visited_category")
    both = both.join(totals.select(F.col("category").alias("bought_category"), "buyers"), "bought_category")
    rate = ratio("visitors_who_bought", "visitors").alias("overlap_rate")
    return both.select("visited_category", "bought_category", "visitors", "buyers", "visitors_who_bought", rate)


Path = tuple[str, ...]


def longer_paths(frequent: set[Path]) -> list[Path]:
    """The paths one category longer that can be frequent: both their beginning and their end are."""
    ends = defaultdict(list)
    for path in frequent:
        ends[path[:-1]].append(path[-1])
    return sorted((*path, category) for path in frequent for category in ends[path[1:]] if category != path[-1])


def path_counts(sessions: DataFrame, known: set[Path], wanted: list[Path]) -> DataFrame:
    """``place`` in ``wanted``, and how many sessions follow that path (``sessions``) and purchase after it (``buying_sessions``).

    ``sessions`` has a row for each session, with the ``categories`` and
    ``times`` of its views and when it last ``purchased``. All beginnings of
    the wanted paths are ``known``. Each task sums up its own sessions.
    """
    paths = [(), *sorted(known, key=len), *wanted]
    number = {path: n for n, path in enumerate(paths)}
    names = sorted({path[-1] for path in paths[1:]})
    onward = np.full((len(paths), len(names)), -1)
    for path in paths[1:]:
        onward[number[path[:-1]], names.index(path[-1])] = number[path]
    steps, first = len(wanted[0]), len(paths) - len(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(paths)), dtype=np.int64)
        for batch in batches:
            lists = batch.column("categories")
            category = pc.fill_null(pc.index_in(lists.flatten(), value_set=pa.array(names, pa.string())), -1).to_numpy()
            session = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[category >= 0]
            # Times are compared by their place among all times of the batch.
            times, time = np.unique(batch.column("times").flatten().to_numpy()[category >= 0], return_inverse=True)
            views = np.unique((session * len(names) + category[category >= 0]) * (len(times) + 1) + time)
            seen = np.unique(views // (len(times) + 1))
            begin = np.searchsorted(seen, np.arange(len(lists) + 1) * len(names))
            purchased = batch.column("purchased")
            last = np.searchsorted(times, pc.fill_null(purchased, 0).to_numpy(), side="right") - 1
            last[pc.is_null(purchased).to_numpy(zero_copy_only=False)] = -1

            session, path, ended = np.arange(len(lists)), np.zeros(len(lists), dtype=np.int64), np.full(len(lists), -1)
            for _ in range(steps):
                sizes = begin[session + 1] - begin[session]
                old = np.repeat(np.arange(len(session)), sizes)
                step = seen[np.arange(len(old)) + np.repeat(begin[session] - np.cumsum(sizes) + sizes, sizes)]
                longer = onward[path[old], step % len(names)]
                old, step, longer = (x[longer >= 0] for x in (old, step, longer))
                view = np.append(views, -1)[np.searchsorted(views, step * (len(times) + 1) + ended[old] + 1)]
                later = view // (len(times) + 1) == step
                session, path, ended = session[old[later]], longer[later], view[later] % (len(times) + 1)
            total += [np.bincount(x, minlength=len(paths)) for x in (path, path[ended <= last[session]])]
        yield pa.record_batch([pa.array(np.arange(len(wanted))), *(pa.array(x[first:]) for x in total)], ["place", "sessions", "buying_sessions"])

    counts = sessions.mapInArrow(run, "place bigint, sessions bigint, buying_sessions bigint")
    return counts.groupBy("place").agg(F.sum("sessions").alias("sessions"), F.sum("buying_sessions").alias("buying_sessions"))


def frequent_purchase_paths(events: DataFrame, min_percent: int = 2) -> DataFrame:
    """Paths of top-level categories after which at least ``min_percent`` of all purchasing sessions purchase.

    A session follows a path if it views these categories one after the other,
    each strictly later; other events may lie between. Of all ways to follow a
    path, the one that ends first leaves most time for further steps and for a
    purchase, so it alone is followed. Paths grow by one category at a time, and
    only frequent ones grow. The sessions are put together once and then read
    where they lie for each length; just the paths' counts travel. Rows without
    session or time are left out.
    """
    spark, time = events.sparkSession, F.unix_micros("event_time")
    view = (F.col("event_type") == VIEW) & F.col("category_code").isNotNull()
    seen = F.struct(top_level_category("category_code").alias("category"), time.alias("time"))
    events = events.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull() & (view | (F.col("event_type") == PURCHASE)))
    sessions = events.groupBy("user_session").agg(
        F.max(F.when(F.col("event_type") == PURCHASE, time)).alias("purchased"), F.collect_set(F.when(view, seen)).alias("seen")
    )
    sessions = written(sessions.select("purchased", F.col("seen.category").alias("categories"), F.col("seen.time").alias("times")), "sessions")
    buyers = sessions.where("purchased is not null")
    enough = min_percent * buyers.count()
    categories = buyers.select(F.explode(F.array_distinct("categories")).alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    wanted = [(r.category,) for r in categories.where(100 * F.col("n") >= enough).collect()]
    found, known = [], set()
    while wanted:
        counts = path_counts(sessions, known, wanted).where((F.col("buying_sessions") > 0) & (100 * F.col("buying_sessions") >= enough))
        frequent = [(wanted[r.place], r.sessions, r.buying_sessions) for r in counts.collect()]
        found += frequent
        known |= {path for path, *_ in frequent}
        wanted = longer_paths({path for path, *_ in frequent})
    result = spark.createDataFrame(found, "path array<string>, sessions bigint, buying_sessions bigint")
    return result.select("*", ratio("buying_sessions", "sessions").alias("buying_rate"))


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of top-level categories that many sessions look through before they purchase."""
    return frequent_purchase_paths(store_events(spark, data_dir))
