"""Account specifications: how each account's statement exports are laid out and typed.

An account is a folder of the drop zone. Its spec says which record holds the header (or which
names to use when there is none), which raw values are required, how columns are typed, and which
columns make up the row fingerprint. Accounts without a spec are read as header-first, all-text
exports, so a new bank can be loaded before anyone writes a spec for it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from importlib import resources

import yaml

TEXT = "TEXT"
NUMERIC = "NUMERIC"
DATETIME = "DATETIME"


@dataclass(frozen=True)
class AccountSpec:
    name: str
    header_row: int = 1
    headers: tuple[str, ...] | None = None
    required_columns: tuple[str, ...] = ()
    ignore_hashes: tuple[str, ...] = ()
    column_types: dict[str, str] = field(default_factory=dict)
    hash_columns: tuple[str, ...] = ()

    @property
    def has_header(self) -> bool:
        return self.headers is None

    @property
    def skip_records(self) -> int:
        """Records at the head of each file that are not data (preamble and header)."""
        return self.header_row if self.has_header else 0

    def type_of(self, column: str) -> str:
        kind = self.column_types.get(column, TEXT)
        return kind if kind in (NUMERIC, DATETIME) else TEXT


def _from_mapping(name: str, entry: dict) -> AccountSpec:
    headers = entry.get("headers")
    return AccountSpec(
        name=name,
        header_row=int(entry.get("header_row", 1)),
        headers=tuple(headers) if headers else None,
        required_columns=tuple(entry.get("required_column") or ()),
        ignore_hashes=tuple(entry.get("ignore_hash") or ()),
        column_types=dict(entry.get("column_types") or {}),
        hash_columns=tuple(entry.get("hash_columns") or ()),
    )


class AccountSpecs:
    """All known account specs, with an all-text default for unknown folders."""

    def __init__(self, specs: dict[str, AccountSpec]):
        self._specs = dict(specs)

    @classmethod
    def from_yaml(cls, text: str) -> AccountSpecs:
        data = yaml.safe_load(text) or {}
        return cls({name: _from_mapping(name, entry or {}) for name, entry in data.items()})

    @classmethod
    def from_file(cls, path: str) -> AccountSpecs:
        with open(path, encoding="utf-8") as fh:
            return cls.from_yaml(fh.read())

    @classmethod
    def default(cls) -> AccountSpecs:
        text = resources.files("ledgerflow.config").joinpath("accounts.yaml").read_text("utf-8")
        return cls.from_yaml(text)

    def get(self, account: str) -> AccountSpec:
        return self._specs.get(account) or AccountSpec(name=account)

    def names(self) -> list[str]:
        return list(self._specs)

    def __contains__(self, account: str) -> bool:
        return account in self._specs
