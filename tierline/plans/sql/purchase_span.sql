-- First and last sale time per code, as epoch seconds and UTC date text.
SELECT customer_code, MIN(moved_at) AS first_epoch, MAX(moved_at) AS last_epoch,
  strftime(DATE '1970-01-01' + CAST(floor(MIN(moved_at) / 86400) AS INTEGER), '%Y-%m-%d') AS first_purchase_date,
  strftime(DATE '1970-01-01' + CAST(floor(MAX(moved_at) / 86400) AS INTEGER), '%Y-%m-%d') AS last_purchase_date
FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
WHERE event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN')
GROUP BY customer_code
