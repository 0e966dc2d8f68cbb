-- uses: spending_profiles
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY pay_cnt) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY pay_amount) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM spending_profiles
