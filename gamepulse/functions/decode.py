"""Decoding of landed API answers.

Each landed row is classified once, row by row and without a shuffle, into
either a decoded value or the first reason code that applies to it:

* both endpoints: ``transport_error`` (no status), ``http_error`` (status 400
  or more), ``bad_json`` (the body is not valid JSON);
* count answers: ``no_count`` when ``response.player_count`` is missing, null,
  not a JSON integer or outside the signed 32-bit range;
* details answers: ``not_found`` when the body holds no entry under the row's
  own app id or that entry's ``success`` is not true, ``empty_details`` when
  its ``data`` is not an object with at least one field; a decoded answer may
  further be flagged ``price_overflow`` and ``bad_genre``.

JSON is parsed into variants by Spark's built-in readers, and a field is used only
when its value has the JSON type it should have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.schemas import COUNT_ENDPOINT, DETAILS_ENDPOINT
from gamepulse.functions.fields import MAX_PRICE_CENTS
from gamepulse.operators.keys import one_per_key

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

INT64_MAX = 2**63 - 1


def _fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row-per-row generator.

    Catalyst pushes a filter on a derived column below the projection that
    derives it by inlining the expression, so ``reason IS NULL`` would parse
    each body several times inside the filter. Filters cannot move below a
    generator, so after this fence the JSON is parsed once per row, in one
    projection, whatever filters follow.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _transport_reason(status: Column) -> Column:
    return F.when(status.isNull(), F.lit("transport_error")).when(
        status >= F.lit(400), F.lit("http_error")
    )


def _parse(rows: DataFrame) -> DataFrame:
    """The rows with ``_json``, the body as the one element of an array, or NULL if it isn't JSON.

    Spark's reader stops after the first value and ignores what follows. Text that
    closes an array early can't close an object as well, so a body is valid when it
    is the only element of an array and also the only value of an object.
    """
    body = F.col("body")
    wrapped = rows.select(
        "run_id", "appid", "fetched_at", "status",
        F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).alias("_list"),
        F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).alias("_object"),
    )
    one = (F.size(F.expr("try_variant_get(_list, '$', 'array<variant>')")) == 1) & (
        F.size(F.expr("try_variant_get(_object, '$', 'map<string,variant>')")) == 1
    )
    return wrapped.select("run_id", "appid", "fetched_at", "status", F.when(one, F.col("_list")).alias("_json"))


def _accept_repeated_keys(df: DataFrame) -> None:
    """A JSON object may repeat a key (the last one counts); by default Spark's variants refuse it."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _text(variant: str, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, and not a number or object."""
    is_text = F.expr(f"schema_of_variant(variant_get({variant}, '{path}')) = 'STRING'")
    return F.when(is_text, F.expr(f"try_variant_get({variant}, '{path}', 'string')"))


def classify_counts(responses: DataFrame) -> DataFrame:
    """Every count row with its decoded ``player_count`` or its ``reason``.

    Columns: run_id, appid, fetched_at, player_count (INT, NULL when rejected),
    reason (NULL when valid).
    """
    _accept_repeated_keys(responses)
    rows = responses.where(F.col("endpoint") == F.lit(COUNT_ENDPOINT))
    value = F.expr("variant_get(_json, '$[0].response.player_count')")
    typed = _parse(rows).select(
        "run_id",
        "appid",
        "fetched_at",
        "status",
        F.col("_json").isNull().alias("_bad_json"),
        F.when(F.schema_of_variant(value) == F.lit("BIGINT"), F.expr("try_variant_get(_json, '$[0].response.player_count', 'bigint')")).alias("_pc"),
    )
    in_range = F.col("_pc").between(INT32_MIN, INT32_MAX)
    reason = F.coalesce(
        _transport_reason(F.col("status")),
        F.when(F.col("_bad_json"), F.lit("bad_json")),
        F.when(~F.coalesce(in_range, F.lit(False)), F.lit("no_count")),
    )
    return _fence(
        typed.select(
            "run_id",
            "appid",
            "fetched_at",
            F.when(reason.isNull(), F.col("_pc").cast("int")).alias("player_count"),
            reason.alias("reason"),
        )
    )


def classify_details(responses: DataFrame) -> DataFrame:
    """Every details row with its decoded fields or its ``reason``.

    Columns: run_id, appid, fetched_at, reason (NULL when decoded), name,
    developers, publishers, release_date_text, price_final, genres (the
    descriptions in list order), price_overflow, bad_genre.
    """
    _accept_repeated_keys(responses)
    rows = responses.where(F.col("endpoint") == F.lit(DETAILS_ENDPOINT))
    top = F.expr("try_variant_get(_json, '$[0]', 'map<string,variant>')")
    entry = _parse(rows).select(
        "run_id",
        "appid",
        "fetched_at",
        "status",
        F.col("_json").isNotNull().alias("_valid"),
        F.element_at(top, F.col("appid").cast("string")).alias("_e"),
    )
    fields = F.coalesce(F.expr("schema_of_variant(variant_get(_e, '$.data'))"), F.lit(""))
    reason = F.coalesce(
        _transport_reason(F.col("status")),
        F.when(~F.col("_valid"), F.lit("bad_json")),
        F.when(
            ~F.coalesce(F.expr("schema_of_variant(variant_get(_e, '$.success')) = 'BOOLEAN' AND try_variant_get(_e, '$.success', 'boolean')"), F.lit(False)),
            F.lit("not_found"),
        ),
        F.when(~fields.startswith("OBJECT<") | (fields == "OBJECT<>"), F.lit("empty_details")),
    )
    # An integer beyond 64 bits is kept as the largest one, so it still counts as too large.
    # Beyond 38 digits it is read as a floating-point number.
    price = "$.data.price_overview.final"
    kind = F.expr(f"schema_of_variant(variant_get(_e, '{price}'))")
    whole = F.expr(f"try_variant_get(_e, '{price}', 'decimal(38,0)')")
    huge = F.when(kind == "DOUBLE", F.expr(f"try_variant_get(_e, '{price}', 'double')"))
    final = (
        F.when(kind.rlike(r"^(BIGINT|DECIMAL\([0-9]+,0\))$"), F.least(F.greatest(whole, F.lit(-INT64_MAX)), F.lit(INT64_MAX)).cast("long"))
        .when(huge >= 1e38, F.lit(INT64_MAX))
        .when(huge <= -1e38, F.lit(-INT64_MAX))
    )
    genres = F.transform(
        F.expr("try_variant_get(_e, '$.data.genres', 'array<variant>')"),
        lambda g: F.when(
            F.schema_of_variant(F.variant_get(g, "$.description", "variant")) == "STRING",
            F.try_variant_get(g, "$.description", "string"),
        ),
    )
    decoded = reason.isNull()
    parsed = entry.select(
        "run_id",
        "appid",
        "fetched_at",
        reason.alias("reason"),
        F.when(decoded, _text("_e", "$.data.name")).alias("name"),
        F.when(decoded, F.expr("try_variant_get(_e, '$.data.developers', 'array<string>')")).alias("developers"),
        F.when(decoded, F.expr("try_variant_get(_e, '$.data.publishers', 'array<string>')")).alias("publishers"),
        F.when(decoded, _text("_e", "$.data.release_date.date")).alias("release_date_text"),
        F.when(decoded, final).alias("price_final"),
        F.when(decoded, genres).alias("genres"),
    )
    out = parsed.select(
        "*",
        F.coalesce(F.col("price_final") > F.lit(MAX_PRICE_CENTS), F.lit(False)).alias("price_overflow"),
        F.coalesce(F.exists("genres", lambda g: g.isNull()), F.lit(False)).alias("bad_genre"),
    )
    return _fence(out)


DETAILS_COLUMNS = [
    "run_id",
    "appid",
    "fetched_at",
    "name",
    "developers",
    "publishers",
    "release_date_text",
    "price_final",
    "genres",
]


def decoded_details(classified: DataFrame) -> DataFrame:
    """Decoded details rows of a ``classify_details`` frame (copies kept)."""
    return classified.where(F.col("reason").isNull()).select(*DETAILS_COLUMNS)


def decoded_counts(classified: DataFrame) -> DataFrame:
    """Valid count rows of a ``classify_counts`` frame (copies kept)."""
    return classified.where(F.col("reason").isNull()).select(
        "run_id", "appid", "fetched_at", "player_count"
    )


def decode_player_count(responses: DataFrame) -> DataFrame:
    """The current player count of each successful count answer, one row per
    landed call (re-delivered copies count once)."""
    return one_per_key(decoded_counts(classify_counts(responses)), ["run_id", "appid"])


def decode_game_details(responses: DataFrame) -> DataFrame:
    """The catalogue fields of each successful details answer, looked up under
    the row's own app id, one row per landed call."""
    return one_per_key(decoded_details(classify_details(responses)), ["run_id", "appid"])


def drop_empty_payloads(responses: DataFrame) -> DataFrame:
    """Keys of the landed answers that carry a usable payload: a non-null
    count (0 included) or non-empty store details."""
    counts = decoded_counts(classify_counts(responses)).select(
        "run_id", "appid", F.lit(COUNT_ENDPOINT).alias("endpoint")
    )
    details = decoded_details(classify_details(responses)).select(
        "run_id", "appid", F.lit(DETAILS_ENDPOINT).alias("endpoint")
    )
    return counts.unionByName(details).distinct()
