"""Reference DuckDB queries that specify the expected output of the jobs that can be expressed in SQL."""

from importlib.resources import files


def get_spec_sql(job_name: str) -> str:
    """Return the reference query for `job_name`. The query reads from a `documents` view."""
    return (files("splitline.llm") / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
