SELECT parcelid,
    if(taxvaluedollarcnt > 0, log10(taxvaluedollarcnt), NULL) AS log_tax_value,
    if(calculatedfinishedsquarefeet > 0, log10(calculatedfinishedsquarefeet), NULL) AS log_area,
    if(lotsizesquarefeet > 0, log10(lotsizesquarefeet), NULL) AS log_lot_size
FROM $finite_roll
