"""Payment processors described as data.

A processor feed is conformed by one generic staging function (``conflux.operators.conform``);
everything that differs between processors lives in a :class:`ProviderSpec`: which raw
column feeds which conformed column, the three status words the processor uses, what happens
to any other status word, and which column carries the merchant account key.

Adding a processor means declaring a new spec (or loading one from JSON/YAML with
:meth:`ProviderSpec.from_dict`), not writing a new staging model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Conformed columns a spec may fill from its raw export; all other staged columns are NULL.
MAPPED_COLUMNS = (
    "transaction_id",
    "merchant_reference_number",
    "status",
    "amount",
    "currency",
    "payment_method_type",
    "network",
    "customer_country",
    "created_at",
)

UNMAPPED_KEEP = "keep"
UNMAPPED_LOWER = "lower"


@dataclass(frozen=True)
class ProviderSpec:
    """How one processor's export maps onto the conformed transaction schema.

    processor_name: the exact (case-sensitive) ``processors.name`` the feed belongs to.
    source_table: name of the raw table holding the export.
    columns: conformed column -> raw column, for every name in ``MAPPED_COLUMNS``.
    merchant_key: raw column holding the processor's own merchant account key.
    status_map: raw status word -> conformed status; matching is exact.
    unmapped_status: ``"keep"`` leaves any other word unchanged, ``"lower"`` lower-cases it.
    reference_json_key: when set, ``columns["merchant_reference_number"]`` is a JSON column
        and the reference is the text of this top-level key.
    """

    processor_name: str
    source_table: str
    columns: Mapping[str, str]
    merchant_key: str
    status_map: Mapping[str, str]
    unmapped_status: str = UNMAPPED_KEEP
    reference_json_key: str | None = None

    def __post_init__(self) -> None:
        missing = [c for c in MAPPED_COLUMNS if c not in self.columns]
        if missing:
            raise ValueError(f"spec for {self.processor_name!r} lacks columns {missing}")
        if self.unmapped_status not in (UNMAPPED_KEEP, UNMAPPED_LOWER):
            raise ValueError(f"unmapped_status must be 'keep' or 'lower', not {self.unmapped_status!r}")

    def raw_column(self, conformed: str) -> str:
        return self.columns[conformed]

    @classmethod
    def from_dict(cls, data: Mapping[str, object]) -> ProviderSpec:
        """Build a spec from plain data, e.g. a parsed JSON or YAML document."""
        columns = data["columns"]
        status_map = data["status_map"]
        if not isinstance(columns, Mapping) or not isinstance(status_map, Mapping):
            raise ValueError("columns and status_map must be mappings")
        json_key = data.get("reference_json_key")
        return cls(
            processor_name=str(data["processor_name"]),
            source_table=str(data["source_table"]),
            columns={str(k): str(v) for k, v in columns.items()},
            merchant_key=str(data["merchant_key"]),
            status_map={str(k): str(v) for k, v in status_map.items()},
            unmapped_status=str(data.get("unmapped_status", UNMAPPED_KEEP)),
            reference_json_key=None if json_key is None else str(json_key),
        )

    def to_dict(self) -> dict[str, object]:
        return {
            "processor_name": self.processor_name,
            "source_table": self.source_table,
            "columns": dict(self.columns),
            "merchant_key": self.merchant_key,
            "status_map": dict(self.status_map),
            "unmapped_status": self.unmapped_status,
            "reference_json_key": self.reference_json_key,
        }


# The four processors with feeds. Status words are each processor's own spelling for
# completed, processing and failed; matching is case-sensitive.
STRIPE = ProviderSpec(
    processor_name="stripe",
    source_table="stripe_transactions",
    columns={
        "transaction_id": "id",
        "merchant_reference_number": "metadata",
        "status": "status",
        "amount": "amount",
        "currency": "currency",
        "payment_method_type": "payment_method_type",
        "network": "payment_method_brand",
        "customer_country": "customer_country",
        "created_at": "created_at",
    },
    merchant_key="merchant_id",
    status_map={"succeeded": "completed", "pending": "processing", "failed": "failed"},
    reference_json_key="order_id",
)

ADYEN = ProviderSpec(
    processor_name="adyen",
    source_table="adyen_transactions",
    columns={
        "transaction_id": "psp_reference",
        "merchant_reference_number": "merchant_reference",
        "status": "result_code",
        "amount": "amount_value",
        "currency": "amount_currency",
        "payment_method_type": "payment_method",
        "network": "card_brand",
        "customer_country": "shopper_country",
        "created_at": "creation_date",
    },
    merchant_key="merchant_account",
    status_map={"Authorised": "completed", "Pending": "processing", "Refused": "failed"},
)

RAPYD = ProviderSpec(
    processor_name="rapyd",
    source_table="rapyd_transactions",
    columns={
        "transaction_id": "transaction_id",
        "merchant_reference_number": "order_id",
        "status": "status",
        "amount": "amount",
        "currency": "currency",
        "payment_method_type": "payment_method_type",
        "network": "card_brand",
        "customer_country": "customer_country",
        "created_at": "created_at",
    },
    merchant_key="merchant_id",
    status_map={"success": "completed", "processing": "processing", "failed": "failed"},
)

CHECKOUT = ProviderSpec(
    processor_name="checkout",
    source_table="checkout_transactions",
    columns={
        "transaction_id": "payment_id",
        "merchant_reference_number": "reference",
        "status": "status",
        "amount": "amount",
        "currency": "currency",
        "payment_method_type": "source_type",
        "network": "card_scheme",
        "customer_country": "billing_country",
        "created_at": "processed_on",
    },
    merchant_key="merchant_id",
    status_map={"Captured": "completed", "Pending": "processing", "Declined": "failed"},
    unmapped_status=UNMAPPED_LOWER,
)

PROVIDERS: tuple[ProviderSpec, ...] = (STRIPE, ADYEN, RAPYD, CHECKOUT)
