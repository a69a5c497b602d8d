-- Distinct UTC months with an effective sale from 2025-01-02 up to 2025-07-01.
WITH m AS (
  SELECT customer_code, moved_at, CAST(final_amount AS DECIMAL(18,2)) AS amount, CAST(quantity AS DECIMAL(18,4)) AS qty,
    COALESCE(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AND cancelled = false AND direction = 'S', false) AS eff_sale,
    COALESCE(event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO') AND cancelled = false AND direction = 'E', false) AS eff_return
  FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
)
SELECT customer_code, CAST(COUNT(DISTINCT ym) AS INTEGER) AS cycles, list_sort(list(DISTINCT ym)) AS purchase_months
FROM (
  SELECT customer_code, strftime(DATE '1970-01-01' + CAST(floor(moved_at / 86400) AS INTEGER), '%Y-%m') AS ym
  FROM m WHERE eff_sale AND moved_at >= 1735776000 AND moved_at < 1751328000
)
GROUP BY customer_code
