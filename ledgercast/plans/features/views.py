"""Feature view definitions, their entity keys and timestamps, and the feature services used by models."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from ledgercast.errors import SchemaMismatchError
from ledgercast.sources.schemas import GOLD_SCHEMAS, Schema

OUTFLOW_SERVICE = "outflow_regression"
# Input features, in the order the outflow model expects.
MODEL_FEATURES = (
    "active_days",
    "inflow_amount",
    "outflow_amount",
    "net_flow",
    "transaction_count",
    "avg_transaction_amount",
    "max_transaction_amount",
    "opening_balance",
    "closing_balance",
    "avg_balance",
    "min_balance",
    "max_balance",
    "cash_withdrawal_amount",
    "card_withdrawal_amount",
    "transfer_out_amount",
    "loan_payment_amount",
    "insurance_payment_amount",
    "domestic_payment_amount",
    "previous_month_outflow",
    "previous_month_inflow",
    "outflow_3m_avg",
    "outflow_3m_sum",
    "outflow_6m_avg",
    "inflow_3m_avg",
    "avg_balance_3m",
    "transaction_count_3m_avg",
    "outflow_mom_change",
    "inflow_mom_change",
    "balance_mom_change",
)
# Features that can be null in an inactive month, in an account's first month, or after a month with no cash flow.
OPTIONAL_FEATURES = (
    "avg_transaction_amount",
    "max_transaction_amount",
    "previous_month_outflow",
    "previous_month_inflow",
    "outflow_mom_change",
    "inflow_mom_change",
    "balance_mom_change",
)

type Selection = str | Sequence[str]


@dataclass(frozen=True)
class FeatureView:
    """A group of ``features`` backed by a gold ``table``. Each row is valid from its ``timestamp`` and never expires.

    A ``static`` view has one row per key.
    """

    name: str
    table: str
    key: str
    timestamp: str
    features: Schema
    static: bool = False

    @classmethod
    def of_gold(
        cls,
        name: str,
        table: str,
        timestamp: str,
        key: str = "account_id",
        static: bool = False,
    ) -> Self:
        """Create a view over all columns in a gold table's schema."""
        features = {
            column: dtype
            for column, dtype in GOLD_SCHEMAS[table].items()
            if column not in (key, timestamp)
        }
        return cls(name, table, key, timestamp, features, static)

    @property
    def schema(self) -> Schema:
        return {self.key: "string", self.timestamp: "date", **self.features}

    def refs(self, *features: str) -> list[str]:
        """Return ``view:feature`` references for the given features."""
        return [f"{self.name}:{feature}" for feature in features]


@dataclass(frozen=True)
class FeatureRegistry:
    """Feature views and services, keyed by name. A service is a list of ``view:feature`` references."""

    views: Mapping[str, FeatureView]
    services: Mapping[str, list[str]]

    def resolve(self, selection: Selection) -> dict[str, list[str]]:
        """Resolve a service name or reference list to features by view. Report all unknown references in one error."""
        refs = (
            self.services.get(selection, [selection])
            if isinstance(selection, str)
            else selection
        )
        features_by_view, unknown_refs = {}, []
        for ref in dict.fromkeys(refs):
            view_name, _, feature = ref.partition(":")
            if view_name in self.views and feature in self.views[view_name].features:
                features_by_view.setdefault(view_name, []).append(feature)
            else:
                unknown_refs.append(ref)
        if unknown_refs:
            raise SchemaMismatchError(
                f"unknown service or features: {', '.join(unknown_refs)}"
            )
        return features_by_view

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, payload: dict) -> "FeatureRegistry":
        return cls(
            {name: FeatureView(**view) for name, view in payload["views"].items()},
            payload["services"],
        )


STATIC_VIEW = FeatureView.of_gold(
    "account_static", "account", "account_open_date", static=True
)
MONTHLY_VIEW = FeatureView.of_gold("account_monthly", "monthly", "reference_month")
REGISTRY = FeatureRegistry(
    views={STATIC_VIEW.name: STATIC_VIEW, MONTHLY_VIEW.name: MONTHLY_VIEW},
    services={OUTFLOW_SERVICE: MONTHLY_VIEW.refs(*MODEL_FEATURES)},
)
