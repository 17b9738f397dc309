SELECT * EXCLUDE (os_abertas) FROM {{degrading_equipment}} ANTI JOIN {{open_orders}} ON equipamento_tag = tag
