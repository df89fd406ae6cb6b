"""A plain-Python statement of the bundle rules, used to check the Spark operators.

It works on a handful of rows collected from a small table and shares no
code with the engine: JSON is parsed with the standard library and every rule
is written out directly.
"""

from __future__ import annotations

import datetime as dt
import json
import re

KEPT = {"Patient": "patients", "Condition": "conditions", "Observation": "observations"}
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")
DATE10 = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def listed(rows, prefix=""):
    return [r for r in rows if r["path"].startswith(prefix) and r["path"].endswith(".json")]


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def date_prefix(s):
    if not s or len(s) < 10 or not DATE10.match(s[:10]):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def instant(s):
    if not s or not ISO.match(s):
        return None
    try:
        value = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _obj(v):
    return isinstance(v, dict)


def _obj_list(v):
    return isinstance(v, list) and all(isinstance(x, dict) for x in v)


def _bad_obj(d, key):
    return key in d and not _obj(d[key])


def _bad_list(d, key):
    return key in d and not _obj_list(d[key])


def _coded_bad(r):
    if _bad_obj(r, "code"):
        return True
    if _obj(r.get("code")) and _bad_list(r["code"], "coding"):
        return True
    return _bad_obj(r, "subject")


def resource_bad(r):
    t = r.get("resourceType")
    if t == "Patient":
        if _bad_list(r, "extension") or _bad_list(r, "address"):
            return True
        return any(_bad_list(e, "extension") for e in r.get("extension", []))
    if t == "Condition":
        if _coded_bad(r) or _bad_obj(r, "clinicalStatus"):
            return True
        return _obj(r.get("clinicalStatus")) and _bad_list(r["clinicalStatus"], "coding")
    if t == "Observation":
        if _coded_bad(r) or _bad_list(r, "category") or _bad_obj(r, "valueQuantity"):
            return True
        cats = r.get("category") or []
        if cats and _bad_list(cats[0], "coding"):
            return True
        if "valueQuantity" not in r and "valueString" not in r and "valueCodeableConcept" in r:
            vcc = r["valueCodeableConcept"]
            return not _obj(vcc) or _bad_list(vcc, "coding")
    return False


def decode(content):
    """(is_object, entry_count, failed, document)."""
    text = content or ""
    if not text.strip(" \t\r\n"):
        return False, None, True, None
    try:
        doc = json.loads(text)
    except ValueError:
        return False, None, True, None
    if not isinstance(doc, dict):
        return False, None, True, None
    if "entry" not in doc:
        return True, 0, False, doc
    entries = doc["entry"]
    if not isinstance(entries, list):
        return True, None, True, doc
    for e in entries:
        if not isinstance(e, dict):
            return True, len(entries), True, doc
        if "resource" in e:
            r = e["resource"]
            if not isinstance(r, dict) or resource_bad(r):
                return True, len(entries), True, doc
    return True, len(entries), False, doc


def kept_resources(rows, prefix=""):
    """(path, resource) for every kept entry of every processed listed file."""
    out = []
    for row in listed(rows, prefix):
        _, _, failed, doc = decode(row["content"])
        if failed:
            continue
        for e in doc.get("entry", []):
            r = e.get("resource")
            if isinstance(r, dict) and r.get("resourceType") in KEPT:
                out.append((row["path"], r))
    return out


def _first(items):
    return items[0] if isinstance(items, list) and items else None


def _ext_text(ext):
    for inner in ext.get("extension") or []:
        if inner.get("url") == "text":
            return as_text(inner.get("valueString"))
    return None


def patient(r):
    race = ethnicity = None
    for ext in r.get("extension") or []:
        url = ext.get("url")
        if not isinstance(url, str):
            continue
        if "us-core-race" in url:
            race = _ext_text(ext)
        elif "us-core-ethnicity" in url:
            ethnicity = _ext_text(ext)
    address = _first(r.get("address")) or {}
    if "deceasedDateTime" in r:
        deceased, deceased_date = True, date_prefix(as_text(r["deceasedDateTime"]))
    elif "deceasedBoolean" in r:
        deceased, deceased_date = r["deceasedBoolean"], None
    else:
        deceased, deceased_date = None, None
    return (as_text(r.get("id")), date_prefix(as_text(r.get("birthDate"))),
            as_text(r.get("gender")), race, ethnicity, as_text(address.get("city")),
            as_text(address.get("state")), as_text(address.get("postalCode")),
            deceased, deceased_date)


def reference_id(ref):
    if ref is not None and "/" in ref:
        return ref.split("/")[-1]
    return ref


def _coding(concept):
    c = _first((concept or {}).get("coding")) or {}
    return as_text(c.get("code")), as_text(c.get("display"))


def condition(r):
    code, display = _coding(r.get("code"))
    status, _ = _coding(r.get("clinicalStatus"))
    ref = as_text((r.get("subject") or {}).get("reference"))
    return (as_text(r.get("id")), reference_id(ref), code, display, status,
            date_prefix(as_text(r.get("onsetDateTime"))),
            date_prefix(as_text(r.get("abatementDateTime"))))


def observation(r):
    code, display = _coding(r.get("code"))
    category, _ = _coding(_first(r.get("category")))
    quantity = unit = string = None
    if "valueQuantity" in r:
        v = r["valueQuantity"].get("value")
        quantity = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        unit = as_text(r["valueQuantity"].get("unit"))
    elif "valueString" in r:
        string = as_text(r["valueString"])
    elif "valueCodeableConcept" in r:
        _, string = _coding(r["valueCodeableConcept"])
    ref = as_text((r.get("subject") or {}).get("reference"))
    return (as_text(r.get("id")), reference_id(ref), code, display, category, quantity, unit,
            string, instant(as_text(r.get("effectiveDateTime"))))


def flattened(rows, table, prefix=""):
    build = {"patients": patient, "conditions": condition, "observations": observation}[table]
    rtype = {v: k for k, v in KEPT.items()}[table]
    return [build(r) for _, r in kept_resources(rows, prefix) if r["resourceType"] == rtype]
