-- Active codes without a party, and listed party codes without any sale.
WITH listed AS (SELECT DISTINCT code FROM (SELECT unnest(codes) AS code FROM allowlists) WHERE code IS NOT NULL),
sale_codes AS (
  SELECT DISTINCT customer_code FROM movements
  WHERE customer_code IS NOT NULL AND customer_code <> '' AND event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN')
),
party_codes AS (SELECT DISTINCT party_code FROM parties WHERE party_code IS NOT NULL AND party_code <> '')
SELECT customer_code, 'no_party' AS reason FROM sale_codes
WHERE customer_code IN (SELECT code FROM listed) AND customer_code NOT IN (SELECT party_code FROM party_codes)
UNION ALL
SELECT party_code AS customer_code, 'no_sale' AS reason FROM party_codes
WHERE party_code IN (SELECT code FROM listed) AND party_code NOT IN (SELECT customer_code FROM sale_codes)
