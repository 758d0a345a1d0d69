-- uses: settlement_report_all_versions
SELECT * FROM settlement_report_all_versions
