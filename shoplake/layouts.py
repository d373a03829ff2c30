"""The shop's data model: feed and event schemas, and their expected values."""

from dataclasses import dataclass

# CDC operation codes.
INSERT, UPDATE, DELETE = OPS = ("I", "U", "D")

# Values sent by the source systems. Comparisons are case- and whitespace-sensitive.
EVENT_TYPES = ("view", "click", "add_to_cart", "purchase")
DEVICES = ("desktop", "mobile", "tablet")
ORDER_STATUSES = ("pending", "completed", "cancelled")
ENGAGED_STATUSES = ("active", "premium")
CHURNED_STATUSES = ("inactive", "suspended")

# User columns for which the business needs change history.
TRACKED_USER_COLUMNS = ("address", "status")

# The fields of a click event, all strings. In JSON files ``event_timestamp`` is called ``timestamp``.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "event_timestamp",
    "session_id",
    "device",
    "referrer",
)
EVENT_JSON_FIELDS = tuple(
    "timestamp" if name == "event_timestamp" else name for name in EVENT_FIELDS
)


@dataclass(frozen=True)
class FeedLayout:
    """Schema of a CDC source table: its key, its columns in file order, and its timestamp and amount columns."""

    name: str
    key: str
    attributes: tuple[str, ...]
    times: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)


USERS = FeedLayout(
    "users",
    "user_id",
    ("name", "email", "address", "created_at", "status"),
    times=("created_at",),
)
ORDERS = FeedLayout(
    "orders",
    "order_id",
    ("user_id", "order_date", "total_amount", "order_status"),
    times=("order_date",),
    amounts=("total_amount",),
)


def string_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)
