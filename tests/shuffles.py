"""Test helper for measuring the shuffle volume of a query plan."""

import io
import re
from contextlib import redirect_stdout


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the row count of each shuffle stage."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())
    return [float(count) for count in counts]
