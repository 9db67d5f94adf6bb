-- uses: analytical
SELECT COLUMNS('^risk_'), had_incident FROM analytical
