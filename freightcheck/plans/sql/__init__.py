"""DuckDB statements that state what some audit queries return.

Each ``<query>.sql`` file computes the same rows as the job of that name
over the input tables registered as views under their own names. A file may
read the result of another one by its name. They are used to check the Spark
jobs on small data.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """Every statement in this folder by query name, with those it reads written before it."""
    texts = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name)) as f:
                texts[name[:-4]] = f.read()

    def read(name: str, found: dict[str, str]) -> dict[str, str]:
        for other in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", texts[name]):
            if other in texts and other not in found:
                read(other, found)
                found[other] = texts[other]
        return found

    out = {}
    for name, text in texts.items():
        parts = ",\n".join(f"{other} AS (\n{own})" for other, own in read(name, {}).items())
        out[name] = f"WITH {parts}\nSELECT * FROM (\n{text})" if parts else text
    return out
