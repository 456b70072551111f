"""Store prices over time, read from the landed details answers.

The catalogue keeps the price a game had when it was first stored. The answers landed
since then tell when the price changed, and the count answers what the players did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import decode_sql
from gamepulse.functions.calendar import bucket_date
from gamepulse.functions.fields import price_col, price_overflow_col


def _merge_equal_prices(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows of equal price within ``keys`` into their first row.

    Adds up ``answers`` and numbers the merged rows of each group from 1 in ``period``.
    """
    order = Window.partitionBy(*keys).orderBy("fetched_at", "run_id")
    changed = F.when(F.col("price") == F.lag("price").over(order), F.lit(0)).otherwise(F.lit(1))
    numbered = rows.withColumn("_changed", changed).withColumn(
        "period", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    merged = numbered.groupBy(*keys, "period", "price").agg(
        F.min(F.struct("fetched_at", "run_id")).alias("_first"), F.sum("answers").alias("answers")
    )
    return merged.select(*keys, "period", "price", "_first.fetched_at", "_first.run_id", "answers")


def game_price_history(details: DataFrame) -> DataFrame:
    """Each game's periods of one store price, numbered from 1 in order of time.

    ``details`` holds decoded details answers, one per call. Answers without a price, or
    with one the catalogue can't hold, say nothing. Equal neighbours are merged within
    each day first, so that a game polled very often is spread over its days and only
    its changes meet in one task. Columns: game_id, period, price, valid_from, valid_to
    (NULL for the last period), answers.
    """
    priced = details.where(F.col("price_final").isNotNull() & ~price_overflow_col(F.col("price_final"))).select(
        F.col("appid").alias("game_id"),
        bucket_date(F.col("fetched_at")).alias("date"),
        "fetched_at",
        "run_id",
        price_col(F.col("price_final")).alias("price"),
        F.lit(1).cast("long").alias("answers"),
    )
    daily = _merge_equal_prices(priced, ["game_id", "date"]).drop("period")
    periods = _merge_equal_prices(daily, ["game_id"])
    following = Window.partitionBy("game_id").orderBy("period")
    return periods.select(
        "game_id",
        "period",
        "price",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(following).alias("valid_to"),
        "answers",
    )


# Within a game, rows of one unbroken price keep the same distance between their place
# among all rows and their place among the rows of that price.
GAME_PRICE_HISTORY_SQL = f"""
WITH placed AS (
  SELECT appid AS game_id, fetched_at, run_id, price_final,
         row_number() OVER (PARTITION BY appid ORDER BY fetched_at, run_id)
           - row_number() OVER (PARTITION BY appid, price_final ORDER BY fetched_at, run_id) AS distance
  FROM ({decode_sql.DECODE_GAME_DETAILS_SQL}) WHERE price_final <= 999999
), periods AS (
  SELECT game_id, price_final, min(fetched_at) AS valid_from, min(run_id) AS run_id, count(*) AS answers
  FROM placed GROUP BY game_id, price_final, distance
)
SELECT game_id, CAST(row_number() OVER w AS INTEGER) AS period,
       CAST(CAST(price_final AS DECIMAL(20, 0)) / 100 AS DECIMAL(6, 2)) AS price,
       valid_from, lead(valid_from) OVER w AS valid_to, answers
FROM periods WINDOW w AS (PARTITION BY game_id ORDER BY valid_from, run_id)
"""


def price_change_effect(history: DataFrame, samples: DataFrame) -> DataFrame:
    """Each price change with the game's mean players in the 24 hours before and after it.

    ``history`` comes from ``game_price_history``, ``samples`` from
    ``first_sample_per_hour``. A change meets only the samples of its own and the two
    neighbouring dates. A mean without samples is NULL, and so is ``effect`` then, or
    when nobody played before.
    """
    order = Window.partitionBy("game_id").orderBy("period")
    changes = history.withColumn("old_price", F.lag("price").over(order)).where(F.col("period") > 1)
    date = bucket_date(F.col("valid_from"))
    days = changes.select(
        "game_id",
        "period",
        F.col("valid_from").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
        F.explode(F.array(F.date_sub(date, 1), date, F.date_add(date, 1))).alias("date"),
    )
    near = days.join(samples.select("game_id", "date", "fetched_at", "playercount"), ["game_id", "date"], "left")
    since = F.unix_micros("fetched_at") - F.unix_micros("changed_at")
    day = F.lit(86_400_000_000)
    means = near.groupBy("game_id", "period", "changed_at", "old_price", "new_price").agg(
        F.avg(F.when((since >= -day) & (since < 0), F.col("playercount"))).alias("players_before"),
        F.avg(F.when((since >= 0) & (since < day), F.col("playercount"))).alias("players_after"),
    )
    effect = F.try_divide(F.col("players_after"), F.col("players_before")) - F.lit(1.0)
    return means.withColumn("effect", effect)


PRICE_CHANGE_EFFECT_SQL = f"""
WITH history AS ({GAME_PRICE_HISTORY_SQL}), samples AS ({decode_sql.FIRST_SAMPLE_PER_HOUR_SQL}), changes AS (
  SELECT new.game_id, new.period, new.valid_from AS changed_at, old.price AS old_price, new.price AS new_price,
         (SELECT avg(playercount) FROM samples s WHERE s.game_id = new.game_id
            AND s.fetched_at >= new.valid_from - INTERVAL 24 HOUR AND s.fetched_at < new.valid_from) AS players_before,
         (SELECT avg(playercount) FROM samples s WHERE s.game_id = new.game_id
            AND s.fetched_at >= new.valid_from AND s.fetched_at < new.valid_from + INTERVAL 24 HOUR) AS players_after
  FROM history new JOIN history old ON old.game_id = new.game_id AND old.period = new.period - 1
)
SELECT *, players_after / nullif(players_before, 0) - 1 AS effect FROM changes
"""
