"""Named jobs over the landing tables. Each job has a DataFrame form (tables in, result out) and a
form taking (spark, folder) that reads the tables from a folder of Parquet files."""

from importlib.resources import files


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of a job, over tables registered under their own names."""
    return (files("busline.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = files("busline.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
