SELECT * FROM {{recon_report}}
