"""JSON-to-column mappings for the support ticket export."""

from tallyhouse.plans.load.staging import Field, Layout

TICKET_WIDTHS = {"status": 40, "subject": 40, "body": 256}

TICKET_LAYOUT = Layout(
    (
        Field("id", "bigint"),
        Field("created_at", "timestamp_ntz"),
        Field("updated_at", "timestamp_ntz"),
        *(Field(name, width=width) for name, width in TICKET_WIDTHS.items()),
        Field("device_os", path="$.details.device.os", width=40),
        Field("first_tag", path="$.details.tags[0]", width=40),
    )
)

# A change in any of these columns creates a new version in the ticket's SCD Type 2 history.
TRACKED_COLUMNS = ("updated_at", "status", "priority")
HISTORY_LAYOUT = (
    TICKET_LAYOUT.narrowed_to("status")
    .uncut()
    .extended_by(Field("priority", "int", lenient=True))
)

# Ordering columns for deduplication: the line that sorts highest is the ticket's latest version.
TICKET_VERSION = ("updated_at", "line_id")
