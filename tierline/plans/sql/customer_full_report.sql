-- reads: purchase_span, receivable_summary, payment_punctuality, delinquency, credit_exposure, brand_diversity, brand_net_value
-- Every coded party with a purchase or a ledger entry, with the figures of those reports.
SELECT p.party_id AS customer_id, p.party_code AS customer_code, COALESCE(p.legal_name, '') AS name,
  s.first_purchase_date, s.last_purchase_date, r.entries, r.paid, r.upcoming, r.overdue,
  q.on_time, q.late_7, q.late_15, q.late_30, q.late_over_30, d.days_overdue, d.overdue_amount,
  CASE WHEN r.customer_code IS NOT NULL THEN c.upcoming_amount END AS upcoming_amount,
  b.brand_count, b.brands, v.brand_values
FROM parties p
LEFT JOIN purchase_span s ON s.customer_code = p.party_code
LEFT JOIN receivable_summary r ON r.customer_code = p.party_code
LEFT JOIN payment_punctuality q ON q.customer_code = p.party_code
LEFT JOIN delinquency d ON d.customer_code = p.party_code
LEFT JOIN credit_exposure c ON c.customer_code = p.party_code
LEFT JOIN brand_diversity b ON b.customer_code = p.party_code
LEFT JOIN (SELECT customer_code, list(net_value ORDER BY net_value DESC, brand) AS brand_values FROM brand_net_value GROUP BY customer_code) v
  ON v.customer_code = p.party_code
WHERE p.party_code <> '' AND (s.customer_code IS NOT NULL OR r.customer_code IS NOT NULL)
