-- needs: current_lines
-- template: typed current_lines
