-- Number of brands bought and their labels by net value, highest first.
WITH m AS (
  SELECT customer_code,
    CASE WHEN brand IS NULL OR brand IN ('', 'null') THEN 'INDEFINIDO' ELSE brand END AS brand,
    event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AS is_sale,
    CAST(ROUND(CASE
      WHEN final_amount IS NOT NULL AND final_amount <> 0 THEN CAST(final_amount AS DECIMAL(38,10))
      WHEN gross_amount IS NOT NULL AND gross_amount <> 0 THEN CAST(gross_amount AS DECIMAL(38,10))
      WHEN total_amount IS NOT NULL AND total_amount <> 0 THEN CAST(total_amount AS DECIMAL(38,10))
      WHEN plain_amount IS NOT NULL AND plain_amount <> '' THEN COALESCE(TRY_CAST(plain_amount AS DECIMAL(38,10)), 0)
      ELSE 0 END, 2) AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
  WHERE event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') OR event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO')
),
v AS (
  SELECT customer_code, brand,
    CAST(SUM(CASE WHEN is_sale THEN amount ELSE 0 END) - SUM(CASE WHEN NOT is_sale THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS net_value
  FROM m GROUP BY customer_code, brand HAVING bool_or(is_sale)
)
SELECT customer_code, CAST(COUNT(*) AS INTEGER) AS brand_count,
  list(brand ORDER BY net_value DESC, brand ASC) AS brands
FROM v GROUP BY customer_code
