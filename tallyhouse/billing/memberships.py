"""Segment memberships and the free-text notes that link them to a contract and a tax id."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    instr,
    last_day,
    lit,
    struct,
    substr,
    to_date,
    trim,
    when,
)

from tallyhouse.functions.conversions import matches

# Expected note format: 'Contrato:<number>,CNPJ:<tax id>'.
CONTRACT_TAG = "Contrato:"
TAX_ID_TAG = "CNPJ:"


def is_open() -> Column:
    """Check for a null end date, which is billing's only criterion for a current membership."""
    return col("datafimsegmento").isNull()


def get_open_memberships(
    memberships: DataFrame, segments: Collection[int]
) -> DataFrame:
    """Return open memberships in ``segments``, parsing ``contrato`` and ``cnpj`` from the note.

    Fields are extracted by position and not normalised, because they must match the keys of earlier
    invoices. Text before the first tag shifts the substring boundary. ``problema`` holds the first
    failed check. Only 'rejected' notes, whose first comma is missing or too early, block billing.
    """
    note = col("observacaosegmento")

    def get_position_after(tag: str) -> Column:
        return instr(note, tag) + len(tag)

    number_length = instr(note, ",") - 1 - len(CONTRACT_TAG)
    number = when(
        number_length >= 0,
        substr(note, get_position_after(CONTRACT_TAG), number_length),
    )
    tax_id = when(number_length >= 0, substr(note, get_position_after(TAX_ID_TAG)))
    is_well_formed = (
        (number != "") & (number == trim(number)) & matches(tax_id, "[0-9./-]+")
    )
    note_status = (
        when(note.isNull(), "missing")
        .when(number_length < 0, "rejected")
        .when(~note.startswith(CONTRACT_TAG), "misplaced")
        .when(~note.contains(TAX_ID_TAG), "no_tax_id")
        .when(~is_well_formed, "stray_text")
        .otherwise("ok")
    )
    open_memberships = memberships.filter(
        col("codigosegmento").isin(*segments) & is_open()
    )
    return open_memberships.withColumns(
        {"contrato": number, "cnpj": tax_id, "problema": note_status}
    )


def compare_validity_by_month(
    memberships: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compare counts of companies active by date range and billed as open, by segment and month."""

    def aggregate_coverage(month: date) -> Column:
        start = to_date("datainiciosegmento")
        end = to_date("datafimsegmento")
        has_started = start.isNull() | (start <= last_day(lit(month)))
        overlaps_month = has_started & (end.isNull() | (end >= month))
        return struct(lit(month).alias("mes"), bool_or(overlaps_month).alias("covered"))

    is_covered = col("covered")
    is_billed = col("open")
    return (
        memberships.dropna(subset=["codigoempresa", "codigosegmento"])
        .groupBy("codigosegmento", "codigoempresa")
        .agg(
            bool_or(is_open()).alias("open"),
            array(*map(aggregate_coverage, months)).alias("months"),
        )
        .select("codigosegmento", "open", inline("months"))
        .groupBy("codigosegmento", "mes")
        .agg(
            count_if(is_covered).alias("vigentes"),
            count_if(is_billed).alias("abertas"),
            count_if(is_covered & ~is_billed).alias("so_vigentes"),
            count_if(is_billed & ~is_covered).alias("so_abertas"),
        )
    )
