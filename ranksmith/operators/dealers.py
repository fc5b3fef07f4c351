"""Dealer leaderboards and a user's own positions.

Input is the typed positions table of ``sources.positions`` (one row per
parsed line, ``line_id`` giving file order).  Text compares exactly: range
labels and emails are case- and space-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranksmith.operators.ordering import rank_in_group, top_n
from ranksmith.operators.relational import union_all

POSITION_FIELDS = ["email", "volume", "qty_in", "qty_out", "net_in", "range"]
ONE_DAY = "1d"


def rank_order() -> list[Column]:
    """Ranking order: volume descending, ties to the earlier line."""
    return [F.col("volume").desc(), F.col("line_id").asc()]


def filter_range(positions: DataFrame, label: str = ONE_DAY) -> DataFrame:
    """Positions whose range label equals ``label`` exactly."""
    return positions.where(F.col("range") == F.lit(label))


def filter_user(positions: DataFrame, user: str, label: str = ONE_DAY) -> DataFrame:
    """Positions with range ``label`` and an email equal to ``user``, byte for byte."""
    return positions.where((F.col("range") == F.lit(label)) & (F.col("email") == F.lit(user)))


def dealer_key() -> Column:
    """Display key: asset type immediately followed by email (keys may collide)."""
    return F.concat(F.col("asset_type"), F.col("email"))


def position_json() -> Column:
    """A position as a JSON object with keys email, volume, in, out, net_in, range."""
    return F.to_json(
        F.struct(
            F.col("email").alias("email"),
            F.col("volume").alias("volume"),
            F.col("qty_in").alias("in"),
            F.col("qty_out").alias("out"),
            F.col("net_in").alias("net_in"),
            F.col("range").alias("range"),
        ),
        {"ignoreNullFields": "false"},
    )


def top_dealers(positions: DataFrame, asset_type: str, n: int = 10, label: str = ONE_DAY) -> DataFrame:
    """The ``n`` largest ``label`` positions of one type, ranked 1..n.

    Dealers are not merged, so one dealer may hold several ranks.
    """
    rows = filter_range(positions, label).where(F.col("asset_type") == F.lit(asset_type))
    ranked = top_n(rows.select("line_id", *POSITION_FIELDS), rank_order(), n)
    return ranked.select("rank", *POSITION_FIELDS, "line_id")


def leaderboards(positions: DataFrame, n: int = 10, label: str = ONE_DAY) -> DataFrame:
    """Per asset type, the ``n`` largest ``label`` positions, one row per dealer.

    1. Rank each type's ``label`` positions by volume (ties to lower
       ``line_id``) and keep ranks 1..n.  The rank filter lets Spark cut each
       type to ``n`` rows per map partition before the shuffle, so a hot type
       never piles up in one task.
    2. Drop every row of a type whose rank-1 row has a blank email.
    3. For each (type, email) keep only the row with the largest rank.

    Steps 2 and 3 run on at most ``n`` rows per type.
    """
    ranked = rank_in_group(
        filter_range(positions, label), ["asset_type"], rank_order(), n
    )
    by_type = Window.partitionBy("asset_type")
    leader_email = F.max(F.when(F.col("rank") == 1, F.col("email"))).over(by_type)
    led = ranked.withColumn("_leader", leader_email).where(F.col("_leader") != F.lit(""))
    per_dealer = Window.partitionBy("asset_type", "email").orderBy(F.col("rank").desc())
    kept = led.withColumn("_last", F.row_number().over(per_dealer)).where(F.col("_last") == 1)
    return kept.select(
        "asset_type", F.col("rank").cast("int").alias("rank"), *POSITION_FIELDS, "line_id"
    )


def user_position(positions: DataFrame, asset_type: str, user: str, label: str = ONE_DAY) -> DataFrame:
    """A user's first ``label`` position in file order within one type: 0 or 1 row."""
    rows = filter_user(positions, user, label).where(F.col("asset_type") == F.lit(asset_type))
    return rows.orderBy("line_id").limit(1).select(*POSITION_FIELDS, "line_id")


def user_positions_by_type(positions: DataFrame, user: str, label: str = ONE_DAY) -> DataFrame:
    """For each type, the user's first ``label`` position in file order.

    A grouped ``min_by`` is a partial aggregate, so each map task sends at
    most one row per type.
    """
    first = (
        filter_user(positions, user, label)
        .groupBy("asset_type")
        .agg(F.min_by(F.struct(*POSITION_FIELDS, "line_id"), F.col("line_id")).alias("p"))
    )
    return first.select("asset_type", *[F.col(f"p.{c}").alias(c) for c in POSITION_FIELDS + ["line_id"]])


def own_positions(positions: DataFrame, label: str = ONE_DAY) -> DataFrame:
    """``email, own``: every dealer's first ``label`` position in each type, as a list by asset type.

    Emails compare exactly, and the blank one is no dealer.
    """
    fields = F.struct("volume", "qty_in", "qty_out", "net_in", "line_id")
    dealers = filter_range(positions, label).where(F.col("email") != F.lit(""))
    first = dealers.groupBy("email", "asset_type").agg(F.min_by(fields, "line_id").alias("p"))
    return first.groupBy("email").agg(F.array_sort(F.collect_list(F.struct("asset_type", "p.*"))).alias("own"))


def rank_changes(positions: DataFrame, n: int = 10, label: str = ONE_DAY) -> DataFrame:
    """Dealers ranked by their summed volume on each trade day, with the change since the type's previous day.

    ``positions`` has a ``trade_day``; rows without one, with another range or with
    a blank email are left out.  Each dealer is ranked among all, so that a rank
    above ``n`` on the day before is known.
    """
    kept = filter_range(positions, label).where(F.col("trade_day").isNotNull() & (F.col("email") != F.lit("")))
    volumes = kept.groupBy("asset_type", "trade_day", "email").agg(F.sum("volume").alias("volume"))
    by_volume = Window.partitionBy("asset_type", "trade_day").orderBy(F.desc("volume"), "email")
    ranked = volumes.withColumn("rank", F.row_number().over(by_volume))
    days = volumes.select("asset_type", "trade_day").distinct()
    days = days.withColumn("next_day", F.lead("trade_day").over(Window.partitionBy("asset_type").orderBy("trade_day")))
    before = ranked.join(days, ["asset_type", "trade_day"]).select(
        "asset_type", F.col("next_day").alias("trade_day"), "email", F.col("rank").alias("previous_rank")
    )
    top = ranked.where(F.col("rank") <= n).join(before, ["asset_type", "trade_day", "email"], "left")
    change = (F.col("previous_rank") - F.col("rank")).alias("change")
    return top.select("asset_type", "trade_day", "rank", "email", "volume", "previous_rank", change)


ADVICE_COLUMNS = ["section", "asset_type", "rank", *POSITION_FIELDS, "line_id"]


def dealer_advice(positions: DataFrame, user: str, n: int = 10, label: str = ONE_DAY) -> DataFrame:
    """Leaderboards (section 'leader') together with the user's own positions ('user').

    ``n`` and ``user`` apply to this call only; cache ``positions`` to reuse
    the parse across calls.
    """
    leaders = leaderboards(positions, n, label).withColumn("section", F.lit("leader"))
    mine = user_positions_by_type(positions, user, label).select(
        F.lit("user").alias("section"),
        "asset_type",
        F.lit(None).cast("int").alias("rank"),
        *POSITION_FIELDS,
        "line_id",
    )
    return union_all(leaders.select(*ADVICE_COLUMNS), mine.select(*ADVICE_COLUMNS))


def volume_quantiles(
    positions: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    label: str = ONE_DAY,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate volume quantiles of ``label`` positions per asset type.

    ``percentile_approx`` keeps a mergeable sketch per map task, so the hot
    type is summarised before the shuffle.  The rank error is at most
    ``n / accuracy``.
    """
    agg = filter_range(positions, label).groupBy("asset_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", list(quantiles), accuracy).alias("_v"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        "asset_type",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_i", "_qv"),
        "n",
    ).select(
        "asset_type",
        F.col("_qv.q").alias("q"),
        "n",
        F.col("_qv.v").cast("int").alias("volume"),
    )
