"""Record schemas for the shop's topics and CSV files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RecordLayout:
    """A record's topic, and its field names and SQL types in serialization order."""

    topic: str
    fields: dict[str, str]
    faulty_times: bool = False

    @property
    def account(self) -> str:
        """The name of the account ID field, which is always the first field."""
        return next(iter(self.fields))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {field_type}" for name, field_type in self.fields.items()
        )

    def fields_of(self, sql_type: str) -> list[str]:
        return [
            name for name, field_type in self.fields.items() if field_type == sql_type
        ]


USER = RecordLayout(
    topic="users",
    fields={
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "gender": "string",
        "ip_address": "string",
        "address": "string",
    },
)

PURCHASE = RecordLayout(
    topic="purchases",
    fields={
        "uid": "bigint",
        "credit_card": "bigint",
        "invoice_address": "string",
        "price": "string",
        "product": "string",
        "event_time": "timestamp",
    },
)

ORDER = RecordLayout(
    topic="transportOrders",
    fields={
        "uid": "bigint",
        "address": "string",
        "product": "string",
        "created_at": "timestamp",
    },
    faulty_times=True,
)

LAYOUTS = {layout.topic: layout for layout in (USER, PURCHASE, ORDER)}
