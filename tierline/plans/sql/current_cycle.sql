-- Whether a code with a sale has an effective sale from 2025-07-01 00:00 UTC on.
SELECT customer_code,
  COALESCE(bool_or(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN') AND cancelled = false AND direction = 'S' AND moved_at >= 1751328000), false) AS current_cycle
FROM (SELECT DISTINCT * FROM movements WHERE customer_code IS NOT NULL AND customer_code <> '')
GROUP BY customer_code
HAVING bool_or(event IN ('S01 - PV - FAT. PEDIDO DE VENDA LINHA MODA - FIS - EST - FIN', 'S02 - PV - FAT. PEDIDO DE VENDA ACESSORIOS - FIS - EST - FIN', 'S03 - PV - FAT. PEDIDO INTERNO COLABORADOR - FIS - EST - FIN', 'S05 - PV - ACERTO / VENDA CONSIGNADA MODA', 'S11 - PV - FAT. TROCA MODA - FIS - EST', 'S12 - PV - FAT. TROCA ACESSORIOS - FIS - EST', 'S13 - PV - FAT. TROCA BELEZA - FIS - EST', 'S16 - PV - ACERTO / VENDA CONSIGNADA ACESSORIOS', 'S18 - PV - ACERTO / VENDA CONSIGNADA BELEZA', 'S22 - PV - FAT. PEDIDO DE VENDA BELEZA - FIS - EST - FIN'))
