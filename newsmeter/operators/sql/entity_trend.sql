-- Daily series of the entity named 'валдория' across sources.
SELECT news_date, entity_type_id, CAST(sum(mention_qnt) AS BIGINT) AS mention_qnt,
       CAST(count(DISTINCT news_src_id) AS BIGINT) AS sources
FROM ({daily_mentions}) d
WHERE entity_id IN (SELECT entity_id FROM entity WHERE entity_name = upper(replace('валдория', 'ß', 'SS')))
GROUP BY ALL
