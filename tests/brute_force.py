"""A plain-Python model of the warehouse, written straight from its rules.

It walks the landing lines one by one with the standard ``json`` module and
applies the batch loop literally (batch by batch, asin by asin).  Tests run
it on small tables and compare with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq


class Invalid(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def strict_load(text: str):
    try:
        return json.loads(text, object_pairs_hook=_no_dupes, parse_float=Decimal,
                          parse_constant=_no_constants)
    except (ValueError, RecursionError) as exc:
        raise Invalid(str(exc)) from exc


def load_date_of(path: str):
    m = re.search(r"load_date=(\d{4}-\d{2}-\d{2})", path)
    return dt.date.fromisoformat(m.group(1)) if m else None


def read_lines(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def ingest(lines: list[dict]) -> list[dict]:
    out = []
    for row in lines:
        base = {"file_path": row["file_path"], "line_no": row["line_no"],
                "load_date": load_date_of(row["file_path"]), "line": row["line"]}
        try:
            value = strict_load(row["line"])
            if isinstance(value, dict):
                docs = [value]
            elif isinstance(value, list) and all(isinstance(v, dict) for v in value):
                docs = value
            else:
                raise Invalid("not an object")
        except Invalid:
            out.append({**base, "item": None, "status": "invalid", "doc": None})
            continue
        for i, d in enumerate(docs):
            out.append({**base, "item": i, "status": "valid", "doc": d})
    return out


def _is_number(v) -> bool:
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def _str(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=str)


def typed_price(doc):
    """(price, ok)."""
    if "price" not in doc or doc["price"] is None:
        return None, True
    v = doc["price"]
    if not _is_number(v):
        return None, False
    q = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(q) >= 10000:
        return None, False
    return q, True


def categories_of(doc):
    c = doc.get("categories")
    if not isinstance(c, list):
        return None
    out = []
    for path in c:
        if not isinstance(path, list):
            return None
        out.append([None if x is None else _str(x) for x in path])
    return out


def primary(categories):
    if not categories or not categories[0]:
        return None
    return categories[0][0]


def stage_products(records):
    staged, rejects = [], []
    for r in records:
        if r["status"] != "valid":
            continue
        d = r["doc"]
        price, ok = typed_price(d)
        key = {k: r[k] for k in ("file_path", "line_no", "item", "load_date")}
        if not ok:
            rejects.append({**key, "feed": "products", "reason": "bad_value"})
            continue
        row = {**key, "asin": _str(d.get("asin")), "title": _str(d.get("title")), "price": price,
               "imurl": _str(d.get("imUrl")), "brand": _str(d.get("brand")),
               "categories": categories_of(d)}
        staged.append(row)
        if row["asin"] is None:
            rejects.append({**key, "feed": "products", "reason": "no_asin"})
    return staged, rejects


def _int_list(v):
    if not isinstance(v, list):
        return None
    out = []
    for x in v:
        if x is None:
            out.append(None)
        elif _is_number(x) and Decimal(x) == int(Decimal(x)):
            out.append(int(x))
        else:
            return "?"
    return out


def stage_reviews(records):
    staged = []
    for r in records:
        if r["status"] != "valid":
            continue
        d = r["doc"]
        rating = d.get("overall")
        rating = (Decimal(rating).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                  if _is_number(rating) else None)
        unix = d.get("unixReviewTime")
        staged.append({k: r[k] for k in ("file_path", "line_no", "item", "load_date")} | {
            "asin": _str(d.get("asin")), "reviewerid": _str(d.get("reviewerID")),
            "reviewername": _str(d.get("reviewerName")), "helpful": _int_list(d.get("helpful")),
            "rating": rating, "reviewtext": _str(d.get("reviewText")), "summary": _str(d.get("summary")),
            "reviewtime": _str(d.get("reviewTime")),
            "unixreviewtime": str(int(unix)) if _is_number(unix) else None})
    return staged


def differs(a, b) -> bool:
    return not (a == b or (a is None and b is None))


def product_dimension(staged_products):
    by_batch = defaultdict(dict)
    for row in sorted(staged_products, key=lambda r: (r["file_path"], r["line_no"], r["item"])):
        if row["asin"] is not None:
            by_batch[row["load_date"]][row["asin"]] = row
    versions, active, next_id = [], {}, 1
    for d in sorted(by_batch):
        opened = []
        for asin, w in by_batch[d].items():
            new = {"asin": asin, "title": w["title"] if w["title"] is not None else "No Name",
                   "price": w["price"], "url": w["imurl"], "brand": w["brand"],
                   "category": primary(w["categories"])}
            cur = active.get(asin)
            if cur is None or differs(cur["price"], new["price"]) or differs(cur["url"], new["url"]):
                if cur is not None:
                    cur["record_end_date"], cur["active_flag"] = d, 0
                opened.append(new)
            else:
                cur.update(title=new["title"], brand=new["brand"], category=new["category"])
        for new in sorted(opened, key=lambda v: v["asin"]):
            new.update(product_id=next_id, record_start_date=d, record_end_date=None, active_flag=1)
            next_id += 1
            versions.append(new)
            active[new["asin"]] = new
    return versions


def price_band(p):
    if p is None:
        return "NA"
    if p < 100:
        return "Below_100"
    if p >= 1000:
        return "Above_1000"
    return f"Below_{(int(p // 100) + 1) * 100}"


def review_day(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2}) (\d{1,2}), (\d{4})", text)
    if not m:
        return "bad"
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return "bad"


def helpful_values(h):
    if not isinstance(h, list) or len(h) != 2 or None in h:
        return None, None
    votes, total = h
    total = 1 if total == 0 else total
    ratio = (Decimal(votes) / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return ratio, int(ratio.quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def review_fact(staged_reviews, versions):
    by_asin = defaultdict(list)
    for v in versions:
        by_asin[v["asin"]].append(v)
    facts, rejects = [], []
    for r in staged_reviews:
        d = r["load_date"]
        match = [v for v in by_asin.get(r["asin"], []) if v["record_start_date"] <= d
                 and (v["record_end_date"] is None or v["record_end_date"] > d)]
        key = {k: r[k] for k in ("file_path", "line_no", "item", "load_date")}
        day = review_day(r["reviewtime"])
        if not match:
            reason = "no_product"
        elif match[0]["category"] is None:
            reason = "no_category"
        elif day == "bad":
            reason = "bad_date"
        else:
            reason = None
        if reason:
            rejects.append({**key, "feed": "reviews", "reason": reason})
            continue
        v = match[0]
        ratio, score = helpful_values(r["helpful"])
        facts.append({**r, "product_id": v["product_id"], "category": v["category"],
                      "band": price_band(v["price"]), "brand": v["brand"], "helpful_ratio": ratio,
                      "helpful": score, "reviewtime": day, "created_date": d,
                      "active": v["active_flag"] == 1})
    return facts, rejects


def build(folder: str) -> dict:
    p_lines, r_lines = read_lines(folder, "product_feed"), read_lines(folder, "review_feed")
    p_rec, r_rec = ingest(p_lines), ingest(r_lines)
    stg_p, p_rejects = stage_products(p_rec)
    stg_r = stage_reviews(r_rec)
    versions = product_dimension(stg_p)
    facts, r_rejects = review_fact(stg_r, versions)
    invalid = [{"file_path": r["file_path"], "line_no": r["line_no"], "item": None,
                "load_date": r["load_date"], "feed": feed, "reason": "invalid_json"}
               for feed, recs in (("products", p_rec), ("reviews", r_rec))
               for r in recs if r["status"] == "invalid"]
    dates = {load_date_of(r["file_path"]) for r in p_lines + r_lines}
    return {"product_records": p_rec, "review_records": r_rec, "stage_products": stg_p,
            "stage_reviews": stg_r, "dim_product": versions, "facts": facts,
            "rejects": invalid + p_rejects + r_rejects, "latest": max(dates)}


def brand_preference(model: dict, k: int = 10):
    groups = defaultdict(lambda: [0, 0, 0])
    for f in model["facts"]:
        if f["created_date"] == model["latest"] and f["active"]:
            g = groups[(f["category"], f["brand"])]
            g[0] += 1
            g[1] += f["rating"] == 5
            g[2] += f["rating"] == 1
    rows = []
    for (cat, brand), (n, hi, lo) in groups.items():
        ratio = None if lo == 0 else float((Decimal(hi) / Decimal(lo)).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP))
        rows.append((cat, brand, n, hi, lo, ratio))
    rows.sort(key=lambda r: (-r[2], r[5] is not None, r[5] or 0, r[0], r[1] is not None, r[1] or ""))
    return rows[:k]
