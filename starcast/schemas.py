"""Explicit schemas and shared column names. Schemas are never inferred from data."""

from dataclasses import dataclass

PAIR = ["user_id", "business_id"]
BUSINESS_PAIR = ["business_a", "business_b"]

RATINGS = "seq bigint, user_id string, business_id string, stars double"
FEED = (
    "event_id bigint, user_id string, business_id string, stars double, "
    "rated_at timestamp, received_at timestamp"
)
FILE_LINES = "seq bigint, file_name string, line string"
JSON_LINES = "seq bigint, line string"
ITEMSETS = "seq bigint, business_ids array<string>"


@dataclass(frozen=True)
class ProfileKind:
    """The names and types of the fields read from user or business profiles."""

    entity: str
    fields: dict[str, str]

    @property
    def key(self) -> str:
        return f"{self.entity}_id"

    @property
    def columns(self) -> dict[str, str]:
        return {self.key: "string", **self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def features(self) -> dict[str, str]:
        """Mapping from profile field name to model feature name."""
        return {field: f"{self.entity}_{field}" for field in self.fields}


USER = ProfileKind(
    "user",
    {
        "review_count": "bigint",
        "average_stars": "double",
        "useful": "bigint",
        "fans": "bigint",
    },
)
BUSINESS = ProfileKind("business", {"stars": "double", "review_count": "bigint"})

FEATURES = (*USER.features.values(), *BUSINESS.features.values())
