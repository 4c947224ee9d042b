"""The invoice model: synced invoices joined to document-level coupons, converted to timestamps and currency units."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import epoch_to_timestamp, timestamp_literal
from tallyhouse.functions.numbers import cents_to_units
from tallyhouse.operators.columns import select_except
from tallyhouse.operators.joins import left_join_children, lookup_join
from tallyhouse.operators.lineage import checkpoint
from tallyhouse.sources.catalog import materialize
from tallyhouse.sources.store import Store

MODEL = "invoice_model"

# Metadata columns that Fivetran adds to synced tables.
SYNCED_AT = "_fivetran_synced"
SYNC_DELETED = "_fivetran_deleted"
SYNC_ID = "_fivetran_id"
SYNC_COLUMNS = (SYNCED_AT, SYNC_DELETED, SYNC_ID)

EPOCH, CENTS, AS_IS = "epoch", "cents", "as is"

# Output columns in order, mapped to their conversions. Write-offs stay in cents.
MODEL_COLUMNS = {
    "id": AS_IS,
    "created_date": EPOCH,
    "generated_at_date": EPOCH,
    "due_date": EPOCH,
    "paid_at_date": EPOCH,
    "updated_date": EPOCH,
    "customer_id": AS_IS,
    "status": AS_IS,
    "amount_due": CENTS,
    "amount_to_collect": CENTS,
    "amount_adjusted": CENTS,
    "subtotal": CENTS,
    "discount": CENTS,
    "credits_applied": CENTS,
    "total": CENTS,
    "amount_paid": CENTS,
    "discount_type": AS_IS,
    "new_sales_amount": CENTS,
    "first_invoice": AS_IS,
    "recurring": AS_IS,
    "channel": AS_IS,
    "currency_code": AS_IS,
    "deleted": AS_IS,
    "exchange_rate": AS_IS,
    "has_advance_charges": AS_IS,
    "is_gifted": AS_IS,
    "net_term_days": AS_IS,
    "subscription_id": AS_IS,
    "term_finalized": AS_IS,
    "write_off_amount": AS_IS,
    "resource_version": EPOCH,
}

# Maps model column names to source column names where they differ.
SOURCE_NAMES = {
    "created_date": "invoice_date",
    "generated_at_date": "generated_at",
    "paid_at_date": "paid_at",
    "updated_date": "updated_at",
    "subtotal": "sub_total",
    "discount": "amount",
}


def is_coupon() -> Column:
    """Test whether a discount is a document-level coupon with a non-null ``entity_id``."""
    return col("entity_id").isNotNull() & (
        col("entity_type") == "document_level_coupon"
    )


def join_invoice_coupons(invoices: DataFrame, discounts: DataFrame) -> DataFrame:
    """Left join invoices to their coupons, dropping the sync metadata columns."""
    coupons = select_except(discounts.filter(is_coupon()), SYNC_COLUMNS)
    return left_join_children(
        select_except(invoices, SYNC_COLUMNS), coupons, "id", "invoice_id"
    )


def invoice_model(
    invoices: DataFrame, discounts: DataFrame, epoch_unit: str = "s"
) -> DataFrame:
    """Build the invoice model. Deleted invoices are kept, and an invoice with coupons has one row per coupon."""
    converters = {
        EPOCH: lambda epoch: epoch_to_timestamp(epoch, epoch_unit),
        CENTS: cents_to_units,
        AS_IS: lambda value: value,
    }
    return join_invoice_coupons(invoices, discounts).select(
        *(
            converters[conversion](col(SOURCE_NAMES.get(name, name))).alias(name)
            for name, conversion in MODEL_COLUMNS.items()
        )
    )


def rebuild_model(
    invoices: DataFrame,
    discounts: DataFrame,
    store: Store,
    table_name: str = MODEL,
    epoch_unit: str = "s",
) -> DataFrame:
    """Overwrite ``table_name`` with a full rebuild of the model and return the stored table."""
    return materialize(
        invoice_model(invoices, discounts, epoch_unit), store, table_name
    )


def refresh_model(
    invoices: DataFrame,
    discounts: DataFrame,
    store: Store,
    since: datetime | None = None,
    until: datetime | None = None,
    epoch_unit: str = "s",
) -> DataFrame:
    """Incrementally refresh the stored model with rows synced in the interval ``[since, until)``.

    An invoice is rebuilt if it or any of its discounts was synced in that interval, since a coupon may have been
    re-synced as another discount type. It is flagged ``refreshed`` only if it or one of its current coupons was synced.
    Other rows are carried over. If ``since`` is omitted or no model is stored yet, a full build is run.
    """
    if until is not None:
        is_before_cutoff = col(SYNCED_AT) < timestamp_literal(until)
        invoices = invoices.filter(is_before_cutoff)
        discounts = discounts.filter(is_before_cutoff)
    existing_model = None if since is None else store.latest(MODEL)
    if existing_model is None:
        model = invoice_model(invoices, discounts, epoch_unit).withColumn(
            "refreshed", lit(False)
        )
    else:
        is_new = col(SYNCED_AT) >= timestamp_literal(since)
        synced_ids = invoices.filter(is_new).select("id", lit(True).alias("refreshed"))
        synced_ids = synced_ids.union(
            discounts.filter(is_new).select("invoice_id", is_coupon().eqNullSafe(True))
        )
        affected_ids = checkpoint(
            synced_ids.groupBy("id").agg(F.max("refreshed").alias("refreshed"))
        )
        rebuilt_df = invoice_model(
            invoices.join(affected_ids, "id", "left_semi"), discounts, epoch_unit
        )
        unchanged_df = lookup_join(
            existing_model, affected_ids, ["id"], "left_anti"
        ).withColumn("refreshed", lit(False))
        model = unchanged_df.unionByName(lookup_join(rebuilt_df, affected_ids, ["id"]))
    store.commit({MODEL: model})
    return store.latest(MODEL)
