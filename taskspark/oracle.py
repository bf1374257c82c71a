"""DuckDB statements that state what some jobs return, for comparison tests.

Each statement lives beside the job it describes and runs over views named
after the tables.
"""

from .operators.dashboard import DASHBOARD_SQL
from .operators.reads import (ACTIVE_STUDENTS_SQL, FILTER_PENDING_SQL, LIST_TASKS_SQL, LIST_USERS_SQL,
                              TASK_USERS_SQL, UNASSIGNED_TASKS_SQL)
from .operators.reports import BUSIEST_TASKS_SQL, TASK_COPY_GROUPS_SQL

ORACLE_SQL = {
    "list_users": LIST_USERS_SQL,
    "list_tasks": LIST_TASKS_SQL,
    "active_students": ACTIVE_STUDENTS_SQL,
    "filter_tasks": FILTER_PENDING_SQL,
    "dashboard_export": DASHBOARD_SQL,
    "task_users": TASK_USERS_SQL,
    "unassigned_tasks": UNASSIGNED_TASKS_SQL,
    "task_copy_groups": TASK_COPY_GROUPS_SQL,
    "busiest_tasks_topk": BUSIEST_TASKS_SQL,
}
