-- Distinct movements that cannot count, with the first failing check.
WITH m AS (SELECT DISTINCT * FROM movements),
known AS (SELECT DISTINCT party_code FROM parties WHERE party_code IS NOT NULL AND party_code <> ''),
r AS (
  SELECT movement_id,
    CASE WHEN customer_code IS NULL OR customer_code = '' THEN 'no_code'
      WHEN customer_code NOT IN (SELECT party_code FROM known) THEN 'unknown_code'
      WHEN moved_at IS NULL THEN 'no_time'
      WHEN event NOT IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN', 'E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO')
        AND upper(regexp_replace(trim(event), ' +', ' ', 'g')) IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN', 'E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO') THEN 'unknown_event'
      WHEN event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN')
        AND (direction IS NULL OR direction <> 'S') THEN 'direction_mismatch'
      WHEN event IN ('E09 - PV - DEVOLUÇÃO DE VENDA', 'E12 - PV - DEVOLUÇÃO DE TROCA - LEGADO')
        AND (direction IS NULL OR direction <> 'E') THEN 'direction_mismatch'
    END AS reason
  FROM m
)
SELECT movement_id, reason FROM r WHERE reason IS NOT NULL
