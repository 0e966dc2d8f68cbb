-- uses: load_calendar, accepted_rows
SELECT dt, 'ODS-订单' AS layer, (SELECT count(*) FROM ods_order o WHERE o.dt = c.dt) AS row_cnt FROM load_calendar c
UNION ALL SELECT dt, 'DWD-订单事实', (SELECT count(*) FROM accepted_rows f WHERE f.dt = c.dt) FROM load_calendar c
UNION ALL SELECT dt, 'DWS-用户汇总', (SELECT count(DISTINCT user_id) FROM accepted_rows f WHERE f.dt = c.dt)
FROM load_calendar c
UNION ALL SELECT dt, 'ADS-KPI', 1 FROM load_calendar
