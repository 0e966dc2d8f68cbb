-- uses: daily_kpi
WITH series AS (
    SELECT dt, unnest(['order_cnt', 'order_amount', 'dau']) AS metric,
        coalesce(unnest([order_cnt, order_amount, dau]), 0)::DECIMAL(18, 2) AS metric_value
    FROM daily_kpi
), compared AS (
    SELECT *, if(count(*) OVER earlier = 14, median(metric_value::DECIMAL(24, 3)) OVER earlier, NULL) AS middle
    FROM series
    WINDOW earlier AS (PARTITION BY metric ORDER BY dt ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT dt, metric, metric_value, middle::DOUBLE AS baseline,
    CASE WHEN metric_value > 1.5 * middle THEN 'high' WHEN metric_value < 0.5 * middle THEN 'low'
        ELSE 'none' END AS alert
FROM compared
