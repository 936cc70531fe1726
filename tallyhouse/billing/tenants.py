"""The firm's billing tenants and their minimum billable quantities per service segment."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

PAYSLIP_SERVICE = "FOLHA"


@dataclass(frozen=True)
class Minimum:
    """Billing minimums: ``each`` for employees and payments separately, ``total`` for their sum."""

    each: int = 0
    total: int = 0

    def billed(self, employees: Column, payments: Column) -> Column:
        """Return the billable payslips for the given employee and contractor payment counts."""
        subtotal = greatest(employees, lit(self.each)) + greatest(
            payments, lit(self.each)
        )
        return greatest(subtotal, lit(self.total))


@dataclass(frozen=True)
class Tenant:
    """An entity that bills its ``segments`` under a ``service_code`` from its catalogue."""

    name: str
    segments: Mapping[int, Minimum]
    service_code: str = PAYSLIP_SERVICE


POOLED = Tenant("tenant_a", {19: Minimum(total=2)})
SEGMENTED = Tenant(
    "tenant_b", {14: Minimum(each=2), 17: Minimum(each=1), 18: Minimum()}
)
TENANTS = (POOLED, SEGMENTED)

# Members of this segment are not charged for payroll processing.
EXEMPT_SEGMENT = 15


def get_tenants_by_segment(tenants: Sequence[Tenant]) -> dict[int, Tenant]:
    """Map each segment to the tenant that bills it."""
    tenants_by_segment = {
        segment: tenant for tenant in tenants for segment in tenant.segments
    }
    if len(tenants_by_segment) < sum(len(tenant.segments) for tenant in tenants):
        raise ValueError("A segment can be billed by only one tenant")
    return tenants_by_segment
