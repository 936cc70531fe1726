from datetime import date, datetime

import pytest

from tallyhouse.billing import facts
from tallyhouse.billing.memberships import get_open_memberships
from tallyhouse.billing.tenants import (
    POOLED,
    SEGMENTED,
    TENANTS,
    Tenant,
    get_tenants_by_segment,
)
from tests.support import to_multiset, make_raw_df

RUN_DATE = date(2023, 3, 18)
MONTH = date(2023, 2, 1)
JANUARY = date(2023, 1, 1)
NOTE = "Contrato:1,CNPJ:2"


class PayrollBuilder:
    """Builds the five payroll tables, one company at a time."""

    def __init__(self, spark):
        self._spark = spark
        self._rows = {dimension.source: [] for dimension in facts.DIMENSIONS}
        self._company = 0

    def add(self, table, **fields):
        self._rows[table].append({"codigoempresa": self._company, **fields})

    def company(self, name, segments, employees=(), payments=(), note=NOTE, end=None):
        self._company += 1
        self.add("empresa", nomeempresa=name)
        for segment in segments:
            fields = {
                "codigosegmento": segment,
                "observacaosegmento": note,
                "datafimsegmento": end,
            }
            self.add("empresasegmento", **fields)
        self.period(1, MONTH, employees)
        for contractor, sequence in payments:
            self.add("terceiropgto", codigoterc=contractor, seq=sequence, compet=MONTH)

    def period(self, period_id, start_date, employees=(), extract=RUN_DATE):
        key = {"codigopercalculo": period_id, "data_execucao": extract}
        self.add("periodocalculo", datainicialfolha=start_date, **key)
        for employee in employees:
            self.add("funcpercalculo", codigofunccontr=employee, **key)

    def payroll(self):
        return facts.Payroll(
            *(make_raw_df(self._spark, name, rows) for name, rows in self._rows.items())
        )

    def billed(self, **options):
        units = facts.build_billing_units(self.payroll(), TENANTS, [MONTH], **options)
        return to_multiset(
            facts.build_billing_facts(units, RUN_DATE).select(
                "cliente", "folhas_apuradas"
            )
        )


@pytest.fixture
def books(spark):
    return PayrollBuilder(spark)


def test_applies_minimum_quantity_per_segment(books):
    # (segments, employee count, contractor payment count, expected billed payslips)
    cases = [
        ([19], 0, 0, 2),
        ([19], 1, 0, 2),
        ([19], 2, 2, 4),
        ([19, 19], 3, 0, 3),
        ([14], 0, 0, 4),
        ([14], 5, 0, 7),
        ([14], 3, 2, 5),
        ([17], 0, 0, 2),
        ([17], 3, 0, 4),
        ([18], 0, 0, None),
        ([18], 0, 2, 2),
        ([15], 4, 1, None),
        ([14, 17], 0, 0, 6),
    ]
    for case in cases:
        segments, num_employees, num_payments, _ = case
        books.company(
            str(case),
            segments,
            range(num_employees),
            [(1, n) for n in range(num_payments)],
        )
    assert books.billed() == to_multiset(
        (str(case), case[-1]) for case in cases if case[-1]
    )


def test_earliest_period_version_determines_billing_month(books):
    books.company("moved", [18], employees=[1, 2, None])
    books.period(2, MONTH, employees=[2, 3])
    books.period(3, JANUARY, extract=date(2023, 2, 18))
    books.period(3, MONTH, employees=[4, 5])
    books.period(4, MONTH, extract=date(2023, 2, 18))
    books.period(4, JANUARY, employees=[6])
    books.period(5, date(2023, 2, 15), employees=[7, 8, 9])
    assert books.billed() == to_multiset([("moved", 4)])


def test_companies_with_same_name_and_note_are_aggregated(books):
    for name, note in (("twin", NOTE), (None, None)):
        books.company(name, [19], employees=[1, 2, 3], payments=[(1, 1)], note=note)
        books.company(name, [19], employees=[3, 11], payments=[(1, 1)], note=note)
        books.company(name, [19], employees=[11], note=note)
    assert books.billed() == to_multiset([("twin", 5), (None, 5)])


def test_payment_keys_collide_without_separator(books):
    books.company("client", [18], payments=[(1, 11), (11, 1), (None, 1)])
    assert books.billed() == to_multiset([("client", 1)])
    assert books.billed(payment_separator="-") == to_multiset([("client", 2)])


def test_tenant_load_preserves_other_tenants_facts_and_rejects(books, warehouse):
    for segment in (19, 14):
        books.company(f"good {segment}", [segment])
        books.company(f"bad {segment}", [segment], note="Contrato:7 CNPJ:111")
    books.company("ends next year", [19], end=datetime(2024, 1, 1))
    for tenant in (POOLED, SEGMENTED, POOLED):
        facts.load_facts(warehouse, books.payroll(), [tenant], [MONTH], RUN_DATE)

    facts_df = warehouse.table(facts.FACT).read().select("empresa", "cliente")
    assert to_multiset(facts_df) == to_multiset(
        [("tenant_a", "good 19"), ("tenant_b", "good 14")]
    )
    rejected_df = warehouse.table(facts.REJECTED_MEMBERSHIPS).read()
    assert to_multiset(rejected_df.select("codigosegmento")) == to_multiset(
        [(14,), (19,)]
    )


def test_notes_are_parsed_by_position(spark):
    expected = [
        ("Contrato:2023/01,CNPJ:111", "2023/01", "111", "ok"),
        ("Contrato: 7, CNPJ: 111", " 7", " 111", "stray_text"),
        ("Contrato:7,CNPJ:111\n", "7", "111\n", "stray_text"),
        ("Contrato:,CNPJ:111", "", "111", "stray_text"),
        ("x Contrato:7,CNPJ:111", "7,C", "111", "misplaced"),
        ("contrato:7,CNPJ:111", ":", "111", "misplaced"),
        ("Contrato:7,", "7", "rato:7,", "no_tax_id"),
        ("Contrato:7 CNPJ:111", None, None, "rejected"),
        ("", None, None, "rejected"),
        (None, None, None, "missing"),
    ]
    rows = [{"codigosegmento": 19, "observacaosegmento": note} for note, *_ in expected]
    memberships_df = get_open_memberships(
        make_raw_df(spark, "empresasegmento", rows), [19]
    )
    assert to_multiset(
        memberships_df.select("observacaosegmento", "contrato", "cnpj", "problema")
    ) == to_multiset(expected)


def test_rejects_segment_assigned_to_multiple_tenants():
    with pytest.raises(ValueError, match="only one tenant"):
        get_tenants_by_segment([POOLED, Tenant("other", POOLED.segments)])
