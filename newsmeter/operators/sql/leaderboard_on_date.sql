-- Statistics rows of 2026-09-15 with display names.
WITH st AS ({mention_stats})
SELECT st.actual_date, t.entity_type_name, s.news_src_name, e.entity_name,
       daily_qnt, daily_rank, weekly_qnt, weekly_rank, monthly_qnt, monthly_rank
FROM st
JOIN entity e ON e.entity_id = st.entity_id
JOIN entity_types t ON t.entity_type_id = st.entity_type_id
JOIN news_sources s ON s.news_src_id = st.news_src_id
WHERE st.actual_date = DATE '2026-09-15'
