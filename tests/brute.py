"""Plain-Python versions of the record rules, used as the expected results in
tests. They process rows one at a time, the way a reader of the rules would,
and share no code with the library."""

from __future__ import annotations

import json


def parse(line):
    """(status, record) of a raw line."""
    if line is None or line.strip() == "":
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    return "ok", obj


def dedup(rows, keys, per_file=False):
    """Of rows (file, line_no, line), the kept (file, line_no, key): the first
    of each key in `keys` by (file, line_no), and every bad line with key None."""
    first = {}
    for f, n, line in rows:
        if parse(line)[0] != "blank":
            key = keys[f, n]
            group = (f, n) if key is None else (key, f if per_file else None)
            first[group] = min(first.get(group, (f.encode(), n, f, key)), (f.encode(), n, f, key))
    return [(f, n, key) for _, n, f, key in first.values()]


def seeds_lower(seed_lines):
    return {s.strip().lower() for s in seed_lines if s.strip()}


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def nb_trend(points):
    """NB2 fit of one term's series [(year, n, year_total), ...], one
    least-squares solve per iteration, as a statistics text describes it."""
    import numpy as np

    points = sorted(points)
    years = np.array([p[0] for p in points], dtype=float)
    y = np.array([p[1] for p in points], dtype=float)
    offset = np.log(np.array([p[2] for p in points], dtype=float))
    k = len(points)
    if k < 3 or years.max() == years.min():
        return {"n_years": k, "total": int(y.sum()), "status": "too_few_years", "iterations": 0}
    x = np.column_stack([np.ones(k), years - years.mean()])
    beta = np.array([np.log(y.sum() / np.exp(offset).sum()), 0.0])
    alpha, status, it = 0.0, "max_iterations", 0
    for it in range(1, 101):
        eta = x @ beta + offset
        mu = np.exp(eta)
        w = mu / (1.0 + alpha * mu)
        z = eta - offset + (y - mu) / mu
        a = (x.T * w) @ x
        if np.linalg.det(a) == 0:
            status = "singular"
            break
        new_beta = np.linalg.solve(a, (x.T * w) @ z)
        mu_new = np.exp(x @ new_beta + offset)
        new_alpha = max(0.0, float(np.sum(((y - mu_new) ** 2 - mu_new) / mu_new**2) / max(k - 2, 1)))
        done = np.max(np.abs(new_beta - beta)) < 1e-8 and abs(new_alpha - alpha) < 1e-8
        beta, alpha = new_beta, new_alpha
        if done:
            status = "converged"
            break
    mu = np.exp(x @ beta + offset)
    ylogy = np.where(y > 0, y * np.log(np.where(y > 0, y, 1) / mu), 0.0)
    if alpha > 0:
        dev = ylogy - (y + 1 / alpha) * np.log((1 + alpha * y) / (1 + alpha * mu))
    else:
        dev = ylogy - (y - mu)
    return {"n_years": k, "total": int(y.sum()), "intercept": float(beta[0]), "slope": float(beta[1]),
            "alpha": alpha, "deviance": float(2 * dev.sum()), "iterations": it, "status": status}


def mean_shift(points):
    """(break_year, before, after, stat) of one term's shares [(year, share)],
    trying every split point; ties go to the earliest year."""
    points = sorted(points)
    n = len(points)
    best = None
    for i in range(1, n):
        before = [s for _, s in points[:i]]
        after = [s for _, s in points[i:]]
        mb, ma = sum(before) / len(before), sum(after) / len(after)
        stat = abs(ma - mb) * ((len(before) * len(after) / n) ** 0.5)
        if best is None or stat > best[3]:
            best = (points[i][0], mb, ma, stat)
    return best
