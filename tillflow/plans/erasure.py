"""Erase the personal data (PII) of closed accounts from the tables, the record stream and the change log."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.catalog import CUSTOMERS, ORDERS
from tillflow.functions.expressions import encode_base64, once
from tillflow.functions.json_text import object_fields
from tillflow.operators import changes
from tillflow.operators.changes import MESSAGE_ID_COLUMNS
from tillflow.operators.history import with_key_columns
from tillflow.operators.records import decode_record_data
from tillflow.operators.skew import union_all
from tillflow.session import materialize_with_stats
from tillflow.sources.shop import Shop

ERASURES = "erasures"
UNSEARCHED_CONTENT = "unsearched_content"
_RECORDS, _LOG = "stream_records", "change_log"
_PII_COLUMNS = CUSTOMERS.columns


def find_closed_accounts(log_df: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each account whose latest change is a delete."""
    deletes_df = changes.get_latest_changes(
        changes.filter_usable_messages(log_df, [CUSTOMERS])
    ).where(changes.is_delete())
    return with_key_columns(deletes_df, CUSTOMERS).select("customer_id").distinct()


def _redact_pii(json_column: Column, images: Column) -> Column:
    """Set the PII fields of the named row ``images`` to null, preserving the rest of the JSON text exactly.

    An empty image name refers to the root object.
    """
    separator_pattern = re.compile(r"[ \t\r\n:,]*")

    def redact(text: str, image_names: list[str]) -> str:
        decoder = json.JSONDecoder(parse_int=str)

        def iter_members(pos: int) -> Iterator[tuple[str, int, int]]:
            pos += 1
            while text[pos := separator_pattern.match(text, pos).end()] != "}":
                name, pos = decoder.raw_decode(text, pos)
                start = separator_pattern.match(text, pos).end()
                pos = decoder.raw_decode(text, start)[1]
                yield name, start, pos

        def find_object_offsets(pos: int) -> dict[str, int]:
            return {
                name: start
                for name, start, _ in iter_members(pos)
                if text[start] == "{"
            }

        root_offset = text.index("{")
        image_offsets = find_object_offsets(
            find_object_offsets(root_offset).get("payload", root_offset)
        ) | {"": root_offset}
        pii_spans = [
            span
            for image in image_names
            for name, *span in iter_members(image_offsets[image])
            if name.lower() in _PII_COLUMNS
        ]
        for start, end in sorted(pii_spans, reverse=True):
            text = f"{text[:start]}null{text[end:]}"
        return text

    @F.pandas_udf("string")
    def redact_udf(texts: pd.Series, image_names: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if names is None else redact(text, names)
                for text, names in zip(texts, image_names)
            ],
            dtype=object,
        )

    return redact_udf(F.when(images.isNotNull(), json_column), images)


def _entry_id(*columns: str) -> Column:
    return F.concat_ws("|", *columns).alias("entry")


def _find_customer_references(shop: Shop) -> DataFrame:
    """Return each ``image`` that references a customer, and each ``malformed`` entry, in the stream and change log."""
    records_df = shop.records.withColumn(
        "fields", once(object_fields(decode_record_data()))
    ).select(
        F.lit(_RECORDS).alias("store"),
        _entry_id("sequence_number"),
        F.col("fields").isNull().alias("malformed"),
        F.lit("").alias("image"),
        "fields",
    )
    messages_df = changes.with_envelope(
        shop.change_log.dropna(subset=["record_content"])
    )
    images_df = changes.with_image_fields(messages_df, "before", "after").select(
        F.lit(_LOG).alias("store"),
        _entry_id(*MESSAGE_ID_COLUMNS),
        (~F.col("well_formed")).alias("malformed"),
        F.stack(F.lit(2), F.lit("before"), "before", F.lit("after"), "after").alias(
            "image", "fields"
        ),
    )
    fields = F.col("fields")
    customer_id = F.when(~F.col("malformed"), fields["customer_id"]).alias(
        "customer_id"
    )
    pii_count = F.size(
        F.array_compact(F.array(*(fields[name] for name in _PII_COLUMNS)))
    ).alias("values_erased")
    references_df = records_df.unionByName(images_df).select(
        "store", "entry", "malformed", "image", customer_id, pii_count
    )
    return references_df.where(F.col("malformed") | F.col("customer_id").isNotNull())


def erase_accounts(shop: Shop, accounts_df: DataFrame, output_dir: str) -> None:
    """Write copies of the customers, orders, record stream and change log without the PII of ``accounts_df``.

    ``output_dir`` becomes a data folder that other jobs can read. It also contains the ``erasures`` audit table
    and ``unsearched_content``, which lists malformed entries that could not be searched. The accounts' customer
    rows are deleted, and the customer columns are set to null wherever else the accounts are referenced.
    Message keys are preserved so that deletes still apply. The source data is not modified.
    """
    accounts_df, references_df, output_shop = (
        materialize_with_stats(accounts_df),
        materialize_with_stats(_find_customer_references(shop)),
        Shop(shop.spark, output_dir),
    )
    matches_df = materialize_with_stats(
        references_df.join(accounts_df, "customer_id", "left_semi").distinct()
    )

    def with_images_to_redact(df: DataFrame, store: str, entry_id: Column) -> DataFrame:
        images_df = (
            matches_df.where(F.col("store") == store)
            .groupBy("entry")
            .agg(F.collect_set("image").alias("images"))
        )
        return df.select("*", entry_id).join(images_df, "entry", "left")

    def build_audit_rows(store: str, key_column: str, df: DataFrame) -> DataFrame:
        pii_count = sum(
            F.col(name).isNotNull().cast("int")
            for name in _PII_COLUMNS
            if name in df.columns
        )
        closed_df = df.join(accounts_df, "customer_id", "left_semi")
        return closed_df.select(
            F.lit(store).alias("store"),
            _entry_id(key_column),
            "customer_id",
            pii_count.alias("values_erased"),
        )

    redacted_data = F.coalesce(
        encode_base64(_redact_pii(decode_record_data(), F.col("images"))), "data"
    )
    redacted_content = F.coalesce(
        _redact_pii(F.col("record_content"), F.col("images")), "record_content"
    )
    records_df = with_images_to_redact(
        shop.records, _RECORDS, _entry_id("sequence_number")
    ).withColumn("data", redacted_data)
    log_df = with_images_to_redact(
        shop.change_log, _LOG, _entry_id(*MESSAGE_ID_COLUMNS)
    ).withColumn("record_content", redacted_content)
    orders_df = shop.orders.join(
        accounts_df.withColumn("closed", F.lit(True)), "customer_id", "left"
    )
    orders_df = orders_df.withColumn(
        "customer_id", F.when(F.col("closed").isNull(), F.col("customer_id"))
    )
    total_erased = F.sum("values_erased").cast("int").alias("values_erased")
    audit_dfs = [
        matches_df.groupBy("store", "entry", "customer_id").agg(total_erased),
        build_audit_rows(CUSTOMERS.stored_name, "customer_id", shop.customers),
        build_audit_rows(ORDERS.stored_name, "order_id", shop.orders),
    ]
    outputs = {
        CUSTOMERS.stored_name: shop.customers.join(
            accounts_df, "customer_id", "left_anti"
        ),
        ORDERS.stored_name: orders_df.select(*ORDERS.columns),
        _RECORDS: records_df.select(*shop.records.columns),
        _LOG: log_df.select(*shop.change_log.columns),
        UNSEARCHED_CONTENT: references_df.where("malformed")
        .select("store", "entry")
        .distinct(),
        ERASURES: union_all(audit_dfs),
    }
    for name, df in outputs.items():
        df.write.parquet(output_shop.path(name))
