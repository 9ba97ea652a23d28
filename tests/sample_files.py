"""Write small CSV files in the upstream source format. All customers, policies and claims are synthetic."""

from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from lakeworks.claims.feed import FEED_COLUMNS

VALID_CLAIM_LINE = "C1,P1,2025-01-05,100"


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_claims(path: Path, *lines: str) -> str:
    """Write a claims CSV file, padding omitted trailing fields with empty values."""
    num_cols = len(FEED_COLUMNS)
    return write_lines(
        path,
        ",".join(FEED_COLUMNS),
        *(line + "," * (num_cols - 1 - line.count(",")) for line in lines),
    )


def write_seeds(
    output_dir: Path,
    loaded_at: datetime,
    amounts: Sequence[int] = (10,) * 5,
    premium: int = 8,
) -> dict:
    """Write one customer, policy and claim per amount, and return the path of each table."""
    ids = range(len(amounts))
    return {
        "raw_customers": write_lines(
            output_dir / "raw_customers.csv",
            "customer_id,first_name,last_name,email,state_code,date_of_birth,created_at,loaded_at",
            *(
                f"{n},Test,Person{n},person{n}@mail.example,TX,1980-01-01,2020-01-01,{loaded_at}"
                for n in ids
            ),
        ),
        "raw_policies": write_lines(
            output_dir / "raw_policies.csv",
            "policy_id,customer_id,policy_type,premium_amount,coverage_amount,start_date,end_date,status,"
            "created_at,loaded_at",
            *(
                f"P{n},{n},Auto,{premium},1000,2024-01-01,2026-01-01,active,2024-01-01,{loaded_at}"
                for n in ids
            ),
        ),
        "raw_claims": write_claims(
            output_dir / "raw_claims.csv",
            *(
                f"C{n},P{n},2025-01-05,{amounts[n]},glass,paid,,{n},2025-01-06,{loaded_at}"
                for n in ids
            ),
        ),
    }
