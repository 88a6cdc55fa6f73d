WITH {star},
rows AS (SELECT order_id, currency, total_amount FROM fct_orders WHERE currency IS NOT NULL),
med AS (SELECT currency, median(total_amount) AS median_amount FROM rows GROUP BY currency),
dev AS (SELECT r.*, m.median_amount, abs(r.total_amount - m.median_amount) AS d FROM rows AS r JOIN med AS m USING (currency)),
mad AS (SELECT currency, median(d) AS mad FROM dev GROUP BY currency)
SELECT dev.order_id, dev.currency, dev.total_amount, dev.median_amount, mad.mad, dev.d / mad.mad AS score
FROM dev JOIN mad USING (currency) WHERE mad.mad > 0 AND dev.d / mad.mad > 10
