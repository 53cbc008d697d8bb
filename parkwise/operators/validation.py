"""Validation of stored snapshot files and their records.

Every current file is parsed once into a variant. Envelope checks and the
checks of every record run inside the file's row (record checks through
`transform` over the record array), so deciding whether a file is accepted
needs no shuffle and no second parse. A record of the usual shape is cleared
by one type probe of the whole record and a few value tests; only other
records pay for the field-by-field checks that name errors. Error names are
sorted and distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwise.functions import jsonchecks as jc
from parkwise.functions.timecells import parse_iso_instant

LOT_TYPES = ["C", "H", "S", "Y"]  # LTA lot types
HDB_LOT_TYPES = ["C", "H", "S", "Y", "unknown"]  # housing feed lot types; 'unknown' when absent
AGENCIES = ["HDB", "LTA", "URA"]
ENVELOPE_TIME_FIELDS = ["timestamp", "poll_start", "poll_end"]


def record_list(v: Column) -> Column:
    """The envelope's records: its field `value`, or `values` where that is absent."""
    return F.coalesce(jc.field(v, "value"), jc.field(v, "values"))


def _instant_errors(v: Column, name: str) -> Column:
    f = jc.field(v, name)
    return F.when(jc.is_absent_or_null(f), F.lit(f"missing_{name}")).when(
        parse_iso_instant(jc.text_value(f)).isNull(), F.lit(f"bad_{name}")
    )


def envelope_errors(v: Column) -> Column:
    checks = [_instant_errors(v, n) for n in ENVELOPE_TIME_FIELDS]
    checks += jc.text_errors(jc.field(v, "source"), "source")
    checks += jc.int_errors(jc.field(v, "pages"), "pages")
    checks += jc.int_errors(jc.field(v, "records_count"), "records_count")
    value = record_list(v)
    checks.append(
        F.when(jc.is_absent_or_null(value), F.lit("missing_value")).when(jc.as_array(value).isNull(), F.lit("bad_value"))
    )
    return F.when(v.isNull(), F.array(F.lit("not_json"))).otherwise(jc.error_list(checks))


# JSON type layouts of a typical valid location-feed record (optional Area and
# Development present or absent); any other layout takes the detailed checks.
_LTA_TYPICAL = [
    "OBJECT<Agency: STRING, Area: STRING, AvailableLots: BIGINT, CarParkID: STRING, Development: STRING, Location: STRING, LotType: STRING>",
    "OBJECT<Agency: STRING, AvailableLots: BIGINT, CarParkID: STRING, Development: STRING, Location: STRING, LotType: STRING>",
    "OBJECT<Agency: STRING, Area: STRING, AvailableLots: BIGINT, CarParkID: STRING, Location: STRING, LotType: STRING>",
    "OBJECT<Agency: STRING, AvailableLots: BIGINT, CarParkID: STRING, Location: STRING, LotType: STRING>",
]


def _lta_typical_ok(r: Column) -> Column:
    """One type probe of the whole record plus three value tests decide the common valid case."""
    lots = F.try_variant_get(r, "$.AvailableLots", "bigint")
    return (
        F.schema_of_variant(r).isin(_LTA_TYPICAL)
        & lots.between(0, jc.INT32_MAX)
        & F.try_variant_get(r, "$.LotType", "string").isin(LOT_TYPES)
        & F.try_variant_get(r, "$.Agency", "string").isin(AGENCIES)
    )


def lta_record_errors(r: Column) -> Column:
    return F.when(F.coalesce(_lta_typical_ok(r), F.lit(False)), F.array().cast("array<string>")).otherwise(
        _lta_record_errors_detailed(r)
    )


def _lta_record_errors_detailed(r: Column) -> Column:
    checks = []
    checks += jc.text_errors(jc.field(r, "CarParkID"), "CarParkID")
    checks += jc.text_errors(jc.field(r, "Location"), "Location")
    checks += jc.int_errors(jc.field(r, "AvailableLots"), "AvailableLots", low=0, high=jc.INT32_MAX)
    checks += jc.text_errors(jc.field(r, "LotType"), "LotType", allowed=LOT_TYPES)
    checks += jc.text_errors(jc.field(r, "Agency"), "Agency", allowed=AGENCIES)
    checks += jc.text_errors(jc.field(r, "Area"), "Area", optional=True)
    checks += jc.text_errors(jc.field(r, "Development"), "Development", optional=True)
    return F.when(~jc.is_object(r), F.array(F.lit("not_object"))).otherwise(jc.error_list(checks))


def _info_entry_errors(e: Column, i: Column) -> Column:
    prefix = F.concat(F.lit("info_"), i.cast("string"), F.lit("_"))
    lot = jc.field(e, "lot_type")
    lot_ok = jc.is_text(lot) & F.coalesce(jc.text_value(lot).isin(HDB_LOT_TYPES), F.lit(False))
    checks = []
    checks += jc.int_errors(jc.field(e, "lots_available"), "lots_available", prefix, low=0, high=jc.INT32_MAX)
    checks += jc.int_errors(jc.field(e, "total_lots"), "total_lots", prefix, low=0, high=jc.INT32_MAX)
    checks.append(F.when(lot.isNotNull() & ~lot_ok, F.concat(prefix, F.lit("bad_lot_type"))))
    return F.when(~jc.is_object(e), F.array(F.concat(prefix, F.lit("not_object")))).otherwise(
        F.array_compact(F.array(*checks))
    )


# JSON type layouts of a typical housing-feed record: every lot entry holds
# text counts, with or without a lot type.
_HDB_TYPICAL = [
    "OBJECT<carpark_info: ARRAY<OBJECT<lot_type: STRING, lots_available: STRING, total_lots: STRING>>, carpark_number: STRING, update_datetime: STRING>",
    "OBJECT<carpark_info: ARRAY<OBJECT<lots_available: STRING, total_lots: STRING>>, carpark_number: STRING, update_datetime: STRING>",
]
_SHORT_DIGITS = r"^[0-9]{1,9}$"  # at most nine digits: always within 0..2147483647


def _hdb_entry_typical_ok(e: Column) -> Column:
    lot = F.try_variant_get(e, "$.lot_type", "variant")
    return F.coalesce(
        F.try_variant_get(e, "$.lots_available", "string").rlike(_SHORT_DIGITS)
        & F.try_variant_get(e, "$.total_lots", "string").rlike(_SHORT_DIGITS)
        & (lot.isNull() | F.try_variant_get(e, "$.lot_type", "string").isin(HDB_LOT_TYPES)),
        F.lit(False),
    )


def _hdb_typical_ok(r: Column) -> Column:
    entries = F.try_variant_get(r, "$.carpark_info", "array<variant>")
    return (
        F.schema_of_variant(r).isin(_HDB_TYPICAL)
        & (F.size(entries) > 0)
        & F.forall(entries, _hdb_entry_typical_ok)
    )


def hdb_record_errors(r: Column) -> Column:
    return F.when(F.coalesce(_hdb_typical_ok(r), F.lit(False)), F.array().cast("array<string>")).otherwise(
        _hdb_record_errors_detailed(r)
    )


def _hdb_record_errors_detailed(r: Column) -> Column:
    info = jc.field(r, "carpark_info")
    entries = jc.as_array(info)
    checks = []
    checks += jc.text_errors(jc.field(r, "carpark_number"), "carpark_number")
    checks += jc.text_errors(jc.field(r, "update_datetime"), "update_datetime")
    checks.append(
        F.when(jc.is_absent_or_null(info), F.lit("missing_carpark_info"))
        .when(entries.isNull(), F.lit("bad_carpark_info"))
        .when(F.size(entries) == 0, F.lit("empty_carpark_info"))
    )
    per_entry = F.flatten(F.transform(entries, _info_entry_errors))
    base = jc.error_list(checks)
    combined = F.array_sort(F.array_distinct(F.concat(base, F.coalesce(per_entry, F.array().cast("array<string>")))))
    return F.when(~jc.is_object(r), F.array(F.lit("not_object"))).otherwise(combined)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse current feed files and attach envelope fields, validation results
    and the record array.

    Adds: parsed, env_errors, env_valid, snapshot_timestamp, body_source,
    poll_start, poll_end, pages, records_count, records (array<variant>),
    n_records, record_errors (array<array<string>>, for envelope-valid files),
    n_bad_records and accepted.
    """
    v = jc.parse_object(F.col("body"))
    out = files.withColumn("_v", v)
    vv = F.col("_v")
    env = envelope_errors(vv)
    records = jc.as_array(record_list(vv))
    out = out.withColumns(
        {
            "parsed": vv.isNotNull(),
            "env_errors": env,
            "snapshot_timestamp": parse_iso_instant(jc.text_value(jc.field(vv, "timestamp"))),
            "body_source": jc.text_value(jc.field(vv, "source")),
            "poll_start": parse_iso_instant(jc.text_value(jc.field(vv, "poll_start"))),
            "poll_end": parse_iso_instant(jc.text_value(jc.field(vv, "poll_end"))),
            "pages": jc.whole_number(jc.field(vv, "pages")).try_cast("int"),
            "records_count": jc.whole_number(jc.field(vv, "records_count")).try_cast("int"),
            "records": records,
        }
    )
    out = out.withColumns(
        {
            "env_valid": F.size(F.col("env_errors")) == 0,
            "n_records": F.when(F.col("records").isNotNull(), F.size(F.col("records"))),
        }
    )
    rec_errors = (
        F.when(F.col("source") == "lta", F.transform(F.col("records"), lta_record_errors))
        .when(F.col("source") == "hdb", F.transform(F.col("records"), hdb_record_errors))
    )
    out = out.withColumn("record_errors", F.when(F.col("env_valid"), rec_errors))
    out = out.withColumn(
        "n_bad_records", F.size(F.filter(F.col("record_errors"), lambda e: F.size(e) > 0))
    )
    return out.withColumn(
        "accepted", F.col("env_valid") & F.coalesce(F.col("n_bad_records") == 0, F.lit(False))
    ).drop("_v")


def file_error_names(parsed: DataFrame) -> Column:
    """Envelope errors plus record errors prefixed 'N:' by array position."""
    prefixed = F.flatten(
        F.transform(
            F.col("record_errors"),
            lambda e, i: F.transform(e, lambda x: F.concat(i.cast("string"), F.lit(":"), x)),
        )
    )
    return F.array_sort(
        F.array_distinct(F.concat(F.col("env_errors"), F.coalesce(prefixed, F.array().cast("array<string>"))))
    )


def validate_envelope(parsed: DataFrame) -> DataFrame:
    return parsed.select("object_key", "source", F.col("env_errors").alias("errors"), F.col("env_valid").alias("valid"))


def _explode_records(parsed: DataFrame, source: str) -> DataFrame:
    valid = parsed.where((F.col("source") == source) & F.col("env_valid"))
    z = F.arrays_zip(F.col("records").alias("r"), F.col("record_errors").alias("e"))
    return valid.select("object_key", F.posexplode(z).alias("position", "_z")).select(
        "object_key", F.col("position").cast("int").alias("position"), F.col("_z.r").alias("_r"), F.col("_z.e").alias("errors")
    )


def validate_lta_records(parsed: DataFrame) -> DataFrame:
    rows = _explode_records(parsed, "lta")
    return rows.select(
        "object_key", "position", jc.text_value(jc.field(F.col("_r"), "CarParkID")).alias("carpark_id"), "errors"
    )


def validate_hdb_records(parsed: DataFrame) -> DataFrame:
    rows = _explode_records(parsed, "hdb")
    return rows.select(
        "object_key",
        "position",
        jc.text_value(jc.field(F.col("_r"), "carpark_number")).alias("carpark_number"),
        "errors",
    )


def bronze_scan(current_under_prefix: DataFrame) -> DataFrame:
    """Envelope fields of current objects, read as they are."""
    v = jc.parse_object(F.col("body"))
    out = current_under_prefix.withColumn("_v", v)
    vv = F.col("_v")
    return out.select(
        "object_key",
        "landed_at",
        vv.isNotNull().alias("parsed"),
        parse_iso_instant(jc.text_value(jc.field(vv, "timestamp"))).alias("snapshot_timestamp"),
        jc.text_value(jc.field(vv, "source")).alias("source"),
        parse_iso_instant(jc.text_value(jc.field(vv, "poll_start"))).alias("poll_start"),
        parse_iso_instant(jc.text_value(jc.field(vv, "poll_end"))).alias("poll_end"),
        jc.whole_number(jc.field(vv, "pages")).try_cast("int").alias("pages"),
        jc.whole_number(jc.field(vv, "records_count")).try_cast("int").alias("records_count"),
        F.size(jc.as_array(record_list(vv))).alias("_n"),
        jc.as_array(record_list(vv)).isNotNull().alias("_is_list"),
    ).select(
        "object_key",
        "landed_at",
        "parsed",
        "snapshot_timestamp",
        "source",
        "poll_start",
        "poll_end",
        "pages",
        "records_count",
        F.when(F.col("_is_list"), F.col("_n")).cast("int").alias("n_records"),
    )


def records_count_mismatch(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("env_valid") & (F.col("records_count") != F.col("n_records")))
    return ok.select(
        "object_key",
        "source",
        "snapshot_timestamp",
        "records_count",
        F.col("n_records").cast("int").alias("n_records"),
        (F.col("records_count") - F.col("n_records")).cast("int").alias("difference"),
    )
