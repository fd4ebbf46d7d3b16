"""Business constants of the blood bank, gathered in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Blood group codes 1..8 and their names, in code order.
GROUP_NAMES = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")

# Enum domains of the source schema.
REQUEST_STATUSES = ("Pending", "Approved", "Fulfilled", "Rejected")
URGENCIES = ("Normal", "Urgent", "Critical")
INVOICE_STATUSES = ("Pending", "Paid", "Overdue")
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled", "No-Show")
CAMP_STATUSES = ("Upcoming", "Ongoing", "Completed", "Cancelled")
DONATION_STATUSES = ("Collected", "Tested", "Approved", "Rejected")
ROLES = ("Super Admin", "Staff", "Donor", "Hospital", "NGO")
ORGANIZER_TYPES = ("NGO", "Hospital", "Government", "CSR", "College")
HOSPITAL_TYPES = ("Government", "Private", "Clinic")
GENDERS = ("Male", "Female", "Other")
DONATION_TYPES = ("Whole Blood", "Apheresis Platelets", "Plasmapheresis")
COMPONENTS = (
    "Whole Blood",
    "Packed Red Blood Cells (PRBC)",
    "Fresh Frozen Plasma (FFP)",
    "Platelets",
    "Cryoprecipitate",
)
# Time slots offered on the booking form.
TIME_SLOTS = ("09:00", "10:00", "11:00", "14:00", "15:00", "16:00")


@dataclass(frozen=True)
class Policy:
    """Rules that decide eligibility, shelf life, prices and lockouts."""

    cooldown_days: int = 58          # a donor may give again only after more than this many days
    shelf_life_days: int = 42        # expiry of a batch opened by a donation
    unit_price: str = "1500.00"      # INR charged per unit provided
    main_site: str = "Central Blood Centre, Ward 3"
    lockout_threshold: int = 4       # failures that lock an account (the update order locks on the 4th)
    lockout_minutes: int = 15


POLICY = Policy()

# The reporting date used by the packaged jobs when none is given.
DEFAULT_AS_OF = dt.date(2026, 12, 1)
DEFAULT_AS_OF_TS = dt.datetime(2026, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
