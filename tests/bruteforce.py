"""A sequential, pure-Python statement loader used as an independent check of the Spark jobs.

It follows the same published rules record by record: Python's csv module tokenizes, values are
cleaned and typed one at a time, and duplicates are tagged with a set while walking files in
arrival order. It is slow by design and only meant for small test tables.
"""

import csv
import hashlib
import io
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from ledgerflow.functions.text import NULL_TOKENS
from ledgerflow.spec import AccountSpecs

_US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$")
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?"
                  r"(Z|[+-]\d{2}:\d{2})?)?$")
_BARE = re.compile(r"^(\d{2}):(\d{2}):(\d{2})$")


def missing(v):
    return v is None or v in NULL_TOKENS


def money(v):
    if missing(v):
        return None, ""
    digits = re.sub(r"[^0-9.\-]", "", v)
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", digits):
        return None, digits
    try:
        d = Decimal(digits).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, digits
    if abs(d) >= Decimal("100000000000000"):
        return None, digits
    return d, digits


def parse_dt(v):
    if missing(v):
        return None, None
    t = v.strip(" ")
    try:
        m = _US.match(t)
        if m:
            y = int(m[3])
            if len(m[3]) == 2:
                y += 2000 if y <= 68 else 1900
            return datetime(y, int(m[1]), int(m[2]), int(m[4] or 0), int(m[5] or 0),
                            int(m[6] or 0)), None
        m = _ISO.match(t)
        if m:
            frac = int((m[7] or ".0")[1:7].ljust(6, "0"))
            ts = datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4] or 0), int(m[5] or 0),
                          int(m[6] or 0), frac)
            off = None
            if m[8] == "Z":
                off = 0
            elif m[8]:
                sign = -1 if m[8][0] == "-" else 1
                off = sign * (int(m[8][1:3]) * 60 + int(m[8][4:6]))
            return ts, off
        m = _BARE.match(t)
        if m:
            return datetime(1970, 1, 1, int(m[1]), int(m[2]), int(m[3])), None
    except ValueError:
        return None, None
    return None, None


def epoch(v):
    ts, off = parse_dt(v)
    if ts is None:
        return None
    base = int((ts.replace(microsecond=0) - datetime(1970, 1, 1)).total_seconds())
    base -= (off or 0) * 60
    return base + (4 if 4 <= ts.month <= 10 else 5) * 3600


def render(kind, value, digits):
    if kind == "NUMERIC":
        if value is None:
            return "None"
        return repr(float(value)) if value != 0 or not digits.startswith("-") else "-0.0"
    if kind == "DATETIME":
        return "None" if value is None else str(value)
    return "nan" if value is None else value


def clean(kind, raw):
    if kind == "NUMERIC":
        return money(raw)
    if kind == "DATETIME":
        return epoch(raw), None
    return (None if missing(raw) else " ".join(raw.split())), None


def fields(record, width=None):
    row = next(csv.reader(io.StringIO(record)), [])
    row = [None if f == "" else f for f in row]
    return row


def load(tables_dir, specs=None):
    """Raw rows {(source_file, record_no): (account, unique_hash, Tags)} and rejects."""
    specs = specs or AccountSpecs.default()
    files = pq.read_table(f"{tables_dir}/statement_file.parquet").to_pylist()
    lines = pq.read_table(f"{tables_dir}/statement_line.parquet").to_pylist()
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["source_file"], []).append(ln)
    pat = re.compile(r"^dropzone/([^/]+)/([^/]+\.[cC][sS][vV])$")
    listed = sorted((f for f in files if pat.match(f["path"])),
                    key=lambda f: (f["arrived_at"], f["path"]))
    stored, seen, raw, rejects, typed = {}, set(), {}, {}, {}
    for f in listed:
        account = pat.match(f["path"])[1]
        spec = specs.get(account)
        if spec.has_header:
            block = (f["header_text"] or "").split("\n")
            names = fields(block[spec.header_row - 1]) if len(block) >= spec.header_row else []
        else:
            names = list(spec.headers)
        own = [n for n in names if n]
        if own:
            stored.setdefault(account, own)
        if account not in stored or set(own) != set(stored[account]):
            continue
        cols = stored[account]
        pos = {}
        for i, n in enumerate(names):
            if n:
                pos.setdefault(n, i)
        kinds = [spec.type_of(c) for c in cols]
        hashed = [c for c in spec.hash_columns if c in cols] or cols
        for ln in sorted(by_file.get(f["path"], []), key=lambda x: x["record_no"]):
            if re.fullmatch(r"\s*", ln["line"]):
                continue
            vals = fields(ln["line"])
            rawv = {c: (vals[pos[c]] if pos[c] < len(vals) else None) for c in cols}
            cleaned = {c: clean(k, rawv[c]) for c, k in zip(cols, kinds)}
            text = account + "".join(render(spec.type_of(c), *cleaned[c]) for c in hashed)
            h = hashlib.sha256(text.encode("utf-8")).hexdigest()
            req = [c for c in spec.required_columns if c in cols and missing(rawv[c])]
            key = (f["path"], ln["record_no"])
            if req:
                rejects[key] = (account, h, ",".join(req))
                continue
            tag = "duplicate" if (account, h) in seen else ""
            seen.add((account, h))
            raw[key] = (account, h, tag)
            typed[key] = {c: cleaned[c][0] for c in cols}
    return raw, rejects, typed


LEDGER = ("amexcc", "amexsv", "psecuch", "psecucc", "paypal", "venmo", "chasecc", "citicc",
          "chasemo", "psecupe", "psecuxd", "psecudr", "mint", "amazon")


def _local_date(e):
    if e is None:
        return None
    utc = datetime(1970, 1, 1) + timedelta(seconds=e)
    hours = 4 if 4 <= utc.month <= 10 else 5
    return (utc - timedelta(hours=hours)).date()


def _neg(v):
    return None if v is None else -v


def ledger(tables_dir):
    """The unified ledger rows, derived row by row from the sequential loader's output."""
    raw, _, typed = load(tables_dir)
    merchants = {m["merchant_id"]: m for m in
                 pq.read_table(f"{tables_dir}/merchant_seed.parquet").to_pylist()
                 if m["merchant_id"] is not None}
    rows = {a: [] for a in LEDGER}
    for key, (account, h, tag) in raw.items():
        if account in rows and tag != "duplicate":
            rows[account].append((h, typed[key]))
    short = lambda h: h[:5] + "..." + h[-4:]
    out = []
    orders = [(v.get("Order Date"), v.get("Total Owed"), v.get("Product Name"), h, v)
              for h, v in rows["amazon"]]
    for account in LEDGER:
        for h, v in rows[account]:
            g = v.get
            if account == "amexcc":
                day = None if g("Date") is None else g("Date") // 86400
                hits = [o for o in orders if o[0] is not None and day is not None
                        and o[0] // 86400 == day and g("Amount") is not None
                        and o[1] == g("Amount")]
                m = merchants.get(g("Description"))
                cat = (m or {}).get("category") or g("Category")
                for o in hits or [None]:
                    product = o[2] if o else None
                    note = product if cat == "AMAZON" and product is not None else g("Extended Details")
                    out.append((short(h), "amexcc", g("Date"), g("Description"), _neg(g("Amount")),
                                cat, note))
                continue
            if account == "amexsv":
                r = (g("Date"), g("Type"), g("Amount"), None, None)
            elif account == "venmo":
                a = g("Amount (total)")
                pick = None if a is None else (g("To") if a < 0 else g("From"))
                r = (g("Datetime"), pick if pick is not None else g("Destination"), a, g("Type"),
                     g("Note"))
            elif account == "paypal":
                r = (g("Date"), g("Name") if g("Name") is not None else g("Type"), g("Amount"),
                     g("Type"), None)
            elif account in ("psecuch", "psecupe", "psecuxd", "psecudr"):
                r = (g("Date"), g("Transaction Description"), g("Amount"), g("Category"), g("Note"))
            elif account == "psecucc":
                parts = [g("Principal"), g("Interest"), g("Fees")]
                r = (g("Date"), g("Transaction Description"),
                     None if None in parts else -sum(parts), g("Category"), g("Note"))
            elif account == "chasecc":
                r = (g("Transaction Date"), g("Description"), g("Amount"), g("Category"), g("Memo"))
            elif account == "citicc":
                d = g("Debit")
                r = (g("Date"), g("Description"), -d if d not in (None, 0) else _neg(g("Credit")),
                     None, None)
            elif account == "chasemo":
                r = (g("Date"), g("Description"), g("Amount"), None, None)
            elif account == "mint":
                a = g("Amount")
                note = (g("Description") or "")
                for part in (g("Labels"), g("Notes")):
                    if part:
                        note += ", " + part
                r = (g("Date"), g("Original Description"),
                     _neg(a) if g("Transaction Type") == "debit" else a, g("Category"),
                     note.strip(" "))
            else:
                po, oid = g("Purchase Order Number"), g("Order ID")
                r = (g("Order Date"), g("Product Name"), g("Total Owed"), "AMAZON",
                     None if po is None or oid is None else po + ", " + oid)
            label = g("Account Name") if account == "mint" else account
            out.append((short(h), label, *r))
    final = []
    for (uh, acct, epoch, merchant, amount, cat, note) in out:
        m = merchants.get(merchant) if merchant is not None else None
        if m:
            cat = m.get("category") or m.get("tx_category") or cat
        final.append((uh, acct, _local_date(epoch), merchant, amount, cat, note))
    return final
