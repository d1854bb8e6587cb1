-- Per month of first order and number of months after it: who orders again, how often and for how much.
WITH o AS (SELECT customer_id, grand_total, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month FROM shop_orders),
f AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, o.month) AS INTEGER) AS month_number, s.cohort_size,
  count(DISTINCT o.customer_id) AS customers, count(*) AS order_count, CAST(sum(o.grand_total) AS DECIMAL(20,2)) AS revenue
FROM o JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY ALL
