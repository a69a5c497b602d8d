-- Net revenue of the last 365 days per coded party (each party of a shared code) with positive sales.
WITH m AS (
  SELECT customer_code, moved_at, CAST(final_amount AS DECIMAL(18,2)) AS amount,
    COALESCE(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AND cancelled = false AND direction = 'S', false) AS eff_sale,
    COALESCE(event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO') AND cancelled = false AND direction = 'E', false) AS eff_return
  FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
),
rev AS (
  SELECT customer_code, COALESCE(SUM(amount) FILTER (WHERE eff_sale), 0) AS sales, COALESCE(SUM(amount) FILTER (WHERE eff_return), 0) AS returns
  FROM m WHERE moved_at >= 1719792000 GROUP BY customer_code
)
SELECT p.party_id AS customer_id, p.party_code AS customer_code, COALESCE(p.legal_name, '') AS name,
  CAST(r.sales - r.returns AS DECIMAL(18,4)) AS value
FROM parties p JOIN rev r ON r.customer_code = p.party_code
WHERE r.sales > 0
