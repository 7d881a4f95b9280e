"""matchform: fantasy-football form, odds, model and prediction-log jobs on Spark.

Operators (``matchform.operators``) are DataFrame -> DataFrame functions;
column builders live in ``matchform.functions``; scans of landed tables and
documents in ``matchform.sources``; end-to-end jobs taking a session and a
folder of landed tables in ``matchform.plans``; streaming jobs in
``matchform.streaming``.
"""

from pathlib import Path

__version__ = "0.1.0"

_ROOT = Path(__file__).resolve().parent


def reference_sql(relative: str) -> str:
    """Text of a reference SQL file shipped beside the job it describes."""
    return (_ROOT / relative).read_text()
