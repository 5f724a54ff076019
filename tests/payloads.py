"""Payload lines read in plain Python, to compare reports with."""

import json
import re

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[fFdD]?")


def amount(text):
    text = None if text is None else str(text).strip()
    return float(text.rstrip("fFdD")) if text and DECIMAL.fullmatch(text) else None


def lines_of(payload):
    """[(kind, entity, amount)] of one payload; only objects inside the right members count."""
    try:
        p = json.loads(payload or "", parse_float=str, parse_int=str)
    except ValueError:
        return []
    out = []
    for member, kind, entity in (("fees_payments", "fee", "fee_id"), ("claims", "claim", "claim_id"), ("gifts", "gift", "gift_id"), ("invoice_numbers", "invoice_number", "number")):
        found = p.get(member) if isinstance(p, dict) else None
        found = [found] if member == "gifts" and isinstance(found, dict) else found if member != "gifts" and isinstance(found, list) else []
        out += [(kind, e.get(entity), amount(e.get("amount"))) for e in found]
    return out
