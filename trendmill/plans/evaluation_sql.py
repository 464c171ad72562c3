"""DuckDB reference queries for the model evaluation jobs."""

from trendmill.plans.shared_sql import SCORED, entropy_sql, build_query

CONFUSION_COUNTS = """
    count(*) FILTER (target = 0 AND prediction = 0) AS tn,
    count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn,
    count(*) FILTER (target = 1 AND prediction = 1) AS tp,
    avg((target = prediction)::INTEGER) AS accuracy"""

_RATES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tn / nullif(tn + fp, 0), 0) AS specificity"""

# ROC-AUC via the Mann-Whitney rank-sum formula. Requires a mid_rank column.
_AUC = """(sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2)
    / nullif(sum(target) * sum(1 - target), 0)"""


def _mid_ranks_cte(rows: str, partition_by: str) -> str:
    return f"""
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY probability)
        + (count(*) OVER (PARTITION BY {partition_by}, probability) - 1) / 2 AS mid_rank
    FROM {rows}
)"""


SCORED_BARS = build_query(SCORED, "SELECT * FROM scored")

MODEL_METRICS = build_query(
    SCORED,
    _mid_ranks_cte("scored", "model_id"),
    f"""
SELECT model_id, count(*) AS n_rows, {_AUC} AS roc_auc, {CONFUSION_COUNTS}, {_RATES}
FROM ranked GROUP BY model_id""",
)

SYMBOL_AUCS = build_query(
    SCORED,
    _mid_ranks_cte("scored", "model_id, symbol"),
    f"""
SELECT model_id, symbol, sum(target)::BIGINT AS up_rows, sum(1 - target)::BIGINT AS down_rows,
    {_AUC} AS roc_auc
FROM ranked GROUP BY model_id, symbol""",
)

ROC_POINTS = build_query(
    SCORED,
    """
points AS (
    SELECT DISTINCT model_id, probability AS threshold,
        (sum(1 - target) OVER at_or_above)::BIGINT AS fp,
        (sum(target) OVER at_or_above)::BIGINT AS tp
    FROM scored
    WINDOW at_or_above AS (PARTITION BY model_id ORDER BY probability DESC)
),
kept AS (
    SELECT * FROM points
    WINDOW w AS (PARTITION BY model_id ORDER BY threshold DESC)
    QUALIFY coalesce(lag(fp) OVER w + lead(fp) OVER w <> 2 * fp
                  OR lag(tp) OVER w + lead(tp) OVER w <> 2 * tp, true)
    UNION ALL
    SELECT DISTINCT model_id, NULL, 0, 0 FROM points
)""",
    """
SELECT model_id, fp, tp, threshold,
    fp / nullif(max(fp) OVER (PARTITION BY model_id), 0) AS fpr,
    tp / nullif(max(tp) OVER (PARTITION BY model_id), 0) AS tpr
FROM kept""",
)

MONTHLY_CONFUSION = build_query(
    SCORED,
    f"""
SELECT model_id, date_trunc('month', date)::DATE AS month, {CONFUSION_COUNTS}, {_RATES}
FROM scored GROUP BY 1, 2""",
)

CLASS_REPORT = build_query(
    SCORED,
    """
classes AS (
    SELECT model_id, ['Down/Sideways', 'Up'][class + 1] AS label,
        coalesce(avg((target = class)::INTEGER) FILTER (prediction = class), 0) AS p,
        coalesce(avg((prediction = class)::INTEGER) FILTER (target = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        count(*) FILTER (target = class) AS n
    FROM (SELECT *, unnest([0, 1]) AS class FROM scored) GROUP BY model_id, class
)""",
    """
SELECT model_id, label, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, avg((target = prediction)::INTEGER), count(*)
FROM scored GROUP BY model_id
UNION ALL
SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT
FROM classes GROUP BY model_id""",
)

PREDICTION_INFORMATION_GAIN = build_query(
    SCORED,
    """
calls AS (
    SELECT model_id, prediction, count(*) AS n, sum(target) AS ups
    FROM scored GROUP BY model_id, prediction
)""",
    f"""
SELECT model_id, sum(n)::BIGINT AS n_rows, sum(n * prediction)::BIGINT AS called_up_rows,
    {entropy_sql("sum(ups)", "sum(n)")} AS parent_entropy,
    sum(n * {entropy_sql("ups", "n")}) / sum(n) AS child_entropy,
    greatest(parent_entropy - child_entropy, 0) AS gain
FROM calls GROUP BY model_id""",
)

PROBABILITY_HISTOGRAM = build_query(
    SCORED,
    """
ranges AS (
    SELECT model_id, target, count(*) AS total,
        CASE WHEN min(probability) = max(probability) THEN 0.5 ELSE 0 END::DOUBLE AS padding,
        min(probability) - padding AS lo, max(probability) + padding AS hi, (hi - lo) / 30 AS width
    FROM scored GROUP BY model_id, target
),
bins AS (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges)""",
    """
SELECT b.model_id, b.target, bin, lo + bin * width AS bin_low, lo + bin * width + width AS bin_high,
    count(probability) AS n_rows, n_rows / (width * total) AS density
FROM bins b LEFT JOIN scored s ON s.model_id = b.model_id AND s.target = b.target
    AND least(floor((probability - lo) / (hi - lo) * 30), 29) = bin
GROUP BY b.model_id, b.target, bin, lo, width, total""",
)

MODEL_FOLD_AUCS = build_query(
    SCORED,
    """
dated AS (
    SELECT *, dense_rank() OVER (ORDER BY date DESC) - 1 AS dates_back,
        (SELECT count(DISTINCT date) // 6 FROM scored) AS block
    FROM scored
),
folded AS (SELECT *, 4 - dates_back // block AS fold FROM dated WHERE block > 0)""",
    _mid_ranks_cte("folded", "model_id, fold"),
    f"""
fold_aucs AS (
    SELECT model_id, fold::INTEGER AS fold, count(target) AS n_rows, {_AUC} AS auc
    FROM (SELECT DISTINCT model_id, unnest(range(5)) AS fold FROM folded)
    LEFT JOIN ranked USING (model_id, fold)
    GROUP BY model_id, fold
),
means AS (SELECT *, avg(auc) OVER (PARTITION BY model_id) AS mean_auc FROM fold_aucs)""",
    """
SELECT *, mean_auc IS NOT NULL
    AND rank() OVER (ORDER BY round(mean_auc, 12) DESC NULLS LAST, model_id) = 1 AS is_best
FROM means""",
)

LATEST_PREDICTIONS = build_query(
    SCORED,
    """
SELECT model_id, symbol, date, close, probability, ['DOWN', 'UP'][prediction + 1] AS direction
FROM scored QUALIFY date = max(date) OVER (PARTITION BY model_id, symbol)""",
)
