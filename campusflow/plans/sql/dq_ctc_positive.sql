SELECT file_name, row_number, batch_id, offer_id, offer_line_id, ctc_lpa FROM l_offers WHERE ctc_lpa IS NULL OR ctc_lpa <= 0
