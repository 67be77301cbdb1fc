"""DuckDB SQL that states the result of jobs whose output plain SQL can express.

Each statement reads the input tables registered as views under their own names.
The statements live beside the jobs they describe; this module only gathers them.
"""

from __future__ import annotations

from formlake.plans import catalogue, drafts

ORACLE_SQL: dict[str, str] = {
    "dim_assessment_template": catalogue.DIM_ASSESSMENT_TEMPLATE_SQL,
    "latest_form_values": drafts.LATEST_FORM_VALUES_SQL,
    "form_completion": drafts.FORM_COMPLETION_SQL,
}
