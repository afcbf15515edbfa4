"""DuckDB statements that state what each billing job returns.

They are an independent second implementation, used to check the Spark
jobs on small tables: every statement runs over the raw tables registered
as views under their own names. Shared cleaning steps are common table
expressions, prepended in dependency order.
"""

from __future__ import annotations

from importlib import resources

#: Shared steps: (CTE name, file holding its body), in dependency order.
SHARED_STEPS = (
    ("code_list", "code_list"),
    ("code_text", "code_text"),
    ("silver_transactions", "cleaned_transactions"),
    ("silver_claims", "cleaned_claims"),
    ("patient_rows", "patient_rows"),
    ("birth_dates", "birth_dates"),
    ("silver_patients", "cleaned_patients"),
)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    shared = {f for _, f in SHARED_STEPS}
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in shared)


def statement(name: str) -> str:
    """The complete DuckDB statement for the job ``name``."""
    ctes = ",\n".join(f"{cte} AS (\n{_body(f)}\n)" for cte, f in SHARED_STEPS)
    return f"WITH {ctes}\n{_body(name)}"
