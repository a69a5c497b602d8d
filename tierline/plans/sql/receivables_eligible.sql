-- Bank-slip receivable titles that were not replaced.
SELECT entry_id, method, due_at, paid_at FROM receivables
WHERE entry_type = 'R' AND replaced = false AND is_title = true AND method IN ('BOLETO', 'BOLETO BANCO ALFA TBS', 'BOLETO BANCO BETA TBS', 'BOLETO BANCO GAMA TBS', 'BOLETO BANCO DELTA TBS')
