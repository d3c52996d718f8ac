SELECT georef_groups.*, codistat, denominazione_it, siglaprovincia
FROM georef_groups JOIN registry ON codice_istat = codistat
