"""Configuration for the follow-up program: UIDs, codes and default dates."""

from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class Program:
    """UIDs of the stages, data elements and attributes in a tracker installation."""

    visit_stage: str = "anb2cjLx3WM"
    call_stage: str = "W7BCOaSquMd"

    stamp_element: str = "XMtcYl6Y3Jp"
    result_element: str = "q362A7evMYt"
    reason_element: str = "MZkqsWH2KSe"
    systolic_element: str = "deSystolic1"
    diastolic_element: str = "deDiastolc1"

    status_attribute: str = "fI1P3Mg1zOZ"
    working_list_attribute: str = "rgeuEnAI0nj"
    full_name_attribute: str = "atFullName1"
    sex_attribute: str = "atSexCode01"
    birth_date_attribute: str = "atBirthDay1"
    phone_attribute: str = "atPhoneNum1"
    card_attribute: str = "atCardNumb1"


PROGRAM = Program()

# Event statuses: open (the patient has not attended yet) and attended.
OPEN_STATUSES = ("SCHEDULE", "OVERDUE")
ATTENDED_STATUSES = ("ACTIVE", "COMPLETED")

# Results a health worker can record for a reminder call.
AGREE_TO_VISIT = "AGREE_TO_VISIT"
REMIND_TO_CALL = "REMIND_TO_CALL"
REMOVE_FROM_OVERDUE = "REMOVE_FROM_OVERDUE"
CALL_RESULTS = (AGREE_TO_VISIT, REMIND_TO_CALL, REMOVE_FROM_OVERDUE)

# Maps removal reasons to patient statuses. Unlisted reasons do not imply a status.
STATUS_BY_REASON = {
    "DIED": "DIED",
    "MOVED": "TRANSFER",
    "TRANSFERRED_TO_ANOTHER_FACILITY": "TRANSFER",
    "TRANSFERRED_TO_PRIVATE_PRACTITIONER": "TRANSFER",
}

# Working list states.
UPCOMING_VISIT = "UPCOMING_VISIT"
OVERDUE_PENDING_CALL = "OVERDUE_PENDING_CALL"
CALLED = "CALLED"
LIST_STATES = (UPCOMING_VISIT, OVERDUE_PENDING_CALL, CALLED)

# Username that marks an attribute value as written by a job rather than a person.
JOB_USER = "trigger"

# An appointment counts as due this long before its scheduled time.
DUE_HORIZON = timedelta(hours=2)
# A visit within this window after a call counts as a return to care.
RETURN_WINDOW = timedelta(days=15)
# A visit within this many days of its due date is on time.
GRACE_DAYS = 3

# Sample data dates: first events, change feed, snapshot and sweeps. Jobs take the dates they
# need as arguments, and the CLI requires them to be set explicitly.
PROGRAM_START = datetime(2023, 6, 1)
FEED_START = datetime(2024, 1, 1)
SNAPSHOT_AT = datetime(2024, 12, 10)
FEED_END = datetime(2025, 2, 1)
SWEEP_TIMES = (datetime(2024, 12, 20), datetime(2025, 1, 6), datetime(2025, 1, 24))
